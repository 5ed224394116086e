-- Keys occurring more than once in the stored bars or the landed vendor bars.
SELECT 'stored_bars' AS table_name, ticker, dt, count(*) AS copies
FROM stored_bars GROUP BY ticker, dt HAVING count(*) > 1
UNION ALL
SELECT 'vendor_bars' AS table_name, ticker, CAST(Date AS DATE) AS dt, count(*) AS copies
FROM vendor_bars GROUP BY ticker, CAST(Date AS DATE) HAVING count(*) > 1
