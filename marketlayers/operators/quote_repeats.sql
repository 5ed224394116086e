-- Quotes present more than once in the quote log.
SELECT ticker, price, volume, ts, source, count(*) AS copies,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM quote_log
GROUP BY ticker, price, volume, ts, source
HAVING count(*) >= 2
