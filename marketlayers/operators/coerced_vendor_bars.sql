-- Vendor bars coerced to raw-table types with their failed bar rules (ascending names).
-- Prices round half away from zero from their shortest decimal text, as Spark's decimal cast.
SELECT seq, ticker, Date, dt, open, high, low, close, volume,
       list_sort(list_filter([
           CASE WHEN price_missing THEN 'price_missing' END,
           CASE WHEN price_too_large THEN 'price_too_large' END,
           CASE WHEN length(ticker) > 10 THEN 'ticker_too_long' END,
           CASE WHEN volume_missing THEN 'volume_missing' END,
           CASE WHEN volume_too_large THEN 'volume_too_large' END
       ], lambda x: x IS NOT NULL)) AS failed
FROM (
    SELECT *,
           (raw_o IS NULL OR isnan(raw_o) OR raw_h IS NULL OR isnan(raw_h)
            OR raw_l IS NULL OR isnan(raw_l) OR raw_c IS NULL OR isnan(raw_c)) AS price_missing,
           ((raw_o IS NOT NULL AND NOT isnan(raw_o) AND open IS NULL)
            OR (raw_h IS NOT NULL AND NOT isnan(raw_h) AND high IS NULL)
            OR (raw_l IS NOT NULL AND NOT isnan(raw_l) AND low IS NULL)
            OR (raw_c IS NOT NULL AND NOT isnan(raw_c) AND close IS NULL)) AS price_too_large,
           (raw_v IS NULL OR isnan(raw_v)) AS volume_missing,
           (raw_v IS NOT NULL AND NOT isnan(raw_v) AND volume IS NULL) AS volume_too_large
    FROM (
        SELECT seq, ticker, Date, CAST(Date AS DATE) AS dt,
            raw_o, raw_h, raw_l, raw_c, raw_v,
            CASE WHEN NOT isnan(raw_o) THEN TRY_CAST(TRY_CAST(raw_o::VARCHAR AS DECIMAL(38, 10)) AS DECIMAL(12, 4)) END AS open,
            CASE WHEN NOT isnan(raw_h) THEN TRY_CAST(TRY_CAST(raw_h::VARCHAR AS DECIMAL(38, 10)) AS DECIMAL(12, 4)) END AS high,
            CASE WHEN NOT isnan(raw_l) THEN TRY_CAST(TRY_CAST(raw_l::VARCHAR AS DECIMAL(38, 10)) AS DECIMAL(12, 4)) END AS low,
            CASE WHEN NOT isnan(raw_c) THEN TRY_CAST(TRY_CAST(raw_c::VARCHAR AS DECIMAL(38, 10)) AS DECIMAL(12, 4)) END AS close,
            CASE WHEN NOT isnan(raw_v) THEN TRY_CAST(trunc(raw_v) AS BIGINT) END AS volume
        FROM (
            -- Through text, so every NaN bit pattern reads as NaN.
            SELECT seq, ticker, Date, "Open"::VARCHAR::DOUBLE AS raw_o,
                   "High"::VARCHAR::DOUBLE AS raw_h, "Low"::VARCHAR::DOUBLE AS raw_l,
                   "Close"::VARCHAR::DOUBLE AS raw_c, "Volume"::VARCHAR::DOUBLE AS raw_v
            FROM vendor_bars
        )
    )
)
