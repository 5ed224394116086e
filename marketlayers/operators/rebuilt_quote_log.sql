-- Each valid quote once, with the earliest time at which it was loaded.
SELECT ticker, price, volume, ts, source, min(loaded_at) AS loaded_at
FROM quote_log
WHERE ticker IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL AND ts IS NOT NULL AND source IS NOT NULL
  AND length(ticker) <= 10 AND length(source) <= 20
GROUP BY ALL
