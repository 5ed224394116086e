-- Stored bars with the newest clean delivery of each requested key in their place, or beside them.
WITH newest AS (
    SELECT c.ticker, c.open, c.high, c.low, c.close, c.volume, c.dt FROM coerced c
    WHERE len(failed) = 0 AND close > 0 AND open > 0 AND volume >= 0
      AND EXISTS (SELECT 1 FROM requests r WHERE r.ticker = c.ticker AND c.dt >= r.start_date AND c.dt < r.end_date)
    QUALIFY row_number() OVER (PARTITION BY ticker, dt ORDER BY seq DESC) = 1
)
SELECT * FROM newest
UNION ALL
SELECT ticker, open, high, low, close, volume, dt FROM stored_bars s
WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.ticker = s.ticker AND n.dt = s.dt)
