-- Gold features over the raw bar table, written independently of the Spark code for DuckDB.
-- Means and VWAP are rounded half away from zero in integer form (units of 0.0001), because
-- DuckDB returns DOUBLE for decimal averages and quotients.
WITH clean_bars AS (
    SELECT ticker, dt, close, volume,
           close::DOUBLE AS px,
           (close * 10000)::HUGEINT AS px_units
    FROM stored_bars
    WHERE close > 0 AND open > 0 AND volume >= 0
),
framed AS (
    SELECT
        ticker, dt, close, volume, px,
        px / lag(px, 1) OVER by_day - 1 AS one_bar,
        px / lag(px, 5) OVER by_day - 1 AS five_bar,
        px / lag(px, 20) OVER by_day - 1 AS twenty_bar,
        sum(px_units) OVER (by_day ROWS 49 PRECEDING) AS units_50,
        count(*) OVER (by_day ROWS 49 PRECEDING) AS bars_50,
        sum(px_units) OVER (by_day ROWS 199 PRECEDING) AS units_200,
        count(*) OVER (by_day ROWS 199 PRECEDING) AS bars_200,
        sum(px_units * volume) OVER (by_day ROWS 9 PRECEDING) AS turnover_10,
        sum(volume::HUGEINT) OVER (by_day ROWS 9 PRECEDING) AS shares_10,
        avg(volume::DOUBLE) OVER (by_day ROWS 19 PRECEDING) AS shares_mean_20,
        stddev_samp(volume::DOUBLE) OVER (by_day ROWS 19 PRECEDING) AS shares_sd_20
    FROM clean_bars
    WINDOW by_day AS (PARTITION BY ticker ORDER BY dt)
),
return_frames AS (
    SELECT *,
        stddev_samp(one_bar) OVER (by_day ROWS 19 PRECEDING) AS one_bar_sd_20,
        avg(greatest(coalesce(one_bar, 0), 0)) OVER (by_day ROWS 13 PRECEDING) AS up_14,
        avg(greatest(-coalesce(one_bar, 0), 0)) OVER (by_day ROWS 13 PRECEDING) AS down_14
    FROM framed
    WINDOW by_day AS (PARTITION BY ticker ORDER BY dt)
)
SELECT
    ticker,
    dt,
    close,
    volume,
    one_bar AS ret_1d,
    five_bar AS ret_5d,
    twenty_bar AS ret_20d,
    round(one_bar_sd_20, 6)::DECIMAL(20, 6) AS vol_20d,
    (((2 * units_50 + bars_50) // (2 * bars_50))::DECIMAL(18, 0) / 10000)::DECIMAL(12, 4) AS ma_50,
    (((2 * units_200 + bars_200) // (2 * bars_200))::DECIMAL(18, 0) / 10000)::DECIMAL(12, 4) AS ma_200,
    CASE WHEN shares_10 > 0
         THEN (((2 * turnover_10 + shares_10) // (2 * shares_10))::DECIMAL(18, 0) / 10000)::DECIMAL(12, 4) END AS vwap_10,
    CASE WHEN shares_sd_20 > 0
         THEN round((volume - shares_mean_20) / shares_sd_20, 4)::DECIMAL(8, 4) END AS vol_zscore,
    CASE WHEN up_14 > 0 AND down_14 > 0
         THEN round(100 * up_14 / (up_14 + down_14), 2)::DECIMAL(5, 2) END AS rsi_14
FROM return_frames
