-- Per date: tickers with features, overbought count, anomaly count.
SELECT dt, count(*) AS tickers,
       count(*) FILTER (WHERE rsi_14 > 70) AS overbought,
       count(*) FILTER (WHERE vol_zscore > 2) AS anomalies
FROM gold GROUP BY dt
