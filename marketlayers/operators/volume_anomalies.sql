-- Volume anomalies, largest score first.
SELECT ticker, dt, close, volume, vol_zscore FROM gold WHERE vol_zscore > 2 ORDER BY vol_zscore DESC
