-- First five requested vendor rows per ticker by Date then seq, with the requested row count.
SELECT ticker, position::INTEGER AS position, seq, Date, Open, High, Low, Close, Volume, rows
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY Date, seq) AS position,
           count(*) OVER (PARTITION BY ticker) AS rows
    FROM requested
)
WHERE position <= 5
