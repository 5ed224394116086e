-- Stored bars, and valid archive bars of other keys, the lowest row_id of each.
SELECT ticker, open, high, low, close, volume, dt, loaded_at FROM stored_bars
UNION ALL
SELECT ticker, open, high, low, close, volume, dt, loaded_at FROM archive_bars a
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND volume IS NOT NULL AND dt IS NOT NULL AND length(ticker) <= 10
  AND NOT EXISTS (SELECT 1 FROM stored_bars s WHERE s.ticker = a.ticker AND s.dt = a.dt)
QUALIFY row_number() OVER (PARTITION BY ticker, dt ORDER BY row_id) = 1
