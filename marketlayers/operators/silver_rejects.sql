-- Raw bars the clean layer drops, with the reasons in a fixed order.
SELECT ticker, dt, open, close, volume,
       list_filter([
           CASE WHEN close <= 0 THEN 'close_not_positive' END,
           CASE WHEN open <= 0 THEN 'open_not_positive' END,
           CASE WHEN volume < 0 THEN 'volume_negative' END
       ], lambda x: x IS NOT NULL) AS reasons
FROM stored_bars
WHERE NOT (close > 0 AND open > 0 AND volume >= 0)
