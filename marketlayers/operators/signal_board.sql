-- Rows firing either signal, with flags.
SELECT ticker, dt, close, volume, rsi_14, vol_zscore,
       coalesce(rsi_14 > 70, false) AS overbought,
       coalesce(vol_zscore > 2, false) AS volume_anomaly
FROM gold
WHERE rsi_14 > 70 OR vol_zscore > 2
