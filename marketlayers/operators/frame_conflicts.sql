-- Ticker-days that different wide downloads deliver with different rounded closes.
SELECT ticker, dt, count(DISTINCT frame_id) AS frames,
       min(close) AS min_close, max(close) AS max_close
FROM (
    SELECT frame_id, CAST(Date AS DATE) AS dt,
           substr(field, strpos(field, '_') + 1) AS ticker,
           TRY_CAST(TRY_CAST(raw_close::VARCHAR AS DECIMAL(38, 10)) AS DECIMAL(12, 4)) AS close
    FROM (UNPIVOT bar_frames ON COLUMNS('^Close_') INTO NAME field VALUE raw_close)
    WHERE NOT isnan(raw_close::VARCHAR::DOUBLE)
)
GROUP BY ticker, dt
HAVING min(close) <> max(close)
