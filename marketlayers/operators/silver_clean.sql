-- Clean bars: positive close and open, non-negative volume; the load stamp dropped.
SELECT ticker, dt, open, high, low, close, volume
FROM stored_bars
WHERE close > 0 AND open > 0 AND volume >= 0
