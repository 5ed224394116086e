-- Returns h gold rows after each signal, for h of 1, 5 and 20.
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY dt) AS k FROM gold),
outcomes AS (
    SELECT a.rsi_14, a.vol_zscore, h.horizon, (b.close::DOUBLE - a.close::DOUBLE) / a.close::DOUBLE AS o
    FROM numbered a CROSS JOIN (VALUES (1), (5), (20)) h(horizon)
    JOIN numbered b ON b.ticker = a.ticker AND b.k = a.k + h.horizon),
grouped AS (
    SELECT 'all' AS signal, horizon, o FROM outcomes
    UNION ALL SELECT 'overbought', horizon, o FROM outcomes WHERE rsi_14 > 70
    UNION ALL SELECT 'volume_anomaly', horizon, o FROM outcomes WHERE vol_zscore > 2)
SELECT signal, horizon, count(*) AS n, avg(o) AS mean_return, stddev_samp(o) AS sd_return,
       avg(CASE WHEN o > 0 THEN 1 ELSE 0 END) AS share_up
FROM grouped GROUP BY signal, horizon
