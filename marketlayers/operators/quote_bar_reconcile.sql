-- Each ticker-day's last logged quote (greatest ts, then price) against the stored close.
WITH q AS (
    SELECT ticker, CAST(ts AS DATE) AS dt,
           max({'ts': ts, 'price': price}).price AS last_price
    FROM quote_log WHERE price > 0
    GROUP BY ticker, CAST(ts AS DATE)
)
SELECT q.ticker, q.dt, q.last_price, s.close,
       (q.last_price - s.close)::DECIMAL(13, 4) AS diff,
       CASE WHEN s.close <> 0 THEN (q.last_price - s.close)::DOUBLE / s.close::DOUBLE END AS rel_diff
FROM q JOIN stored_bars s ON s.ticker = q.ticker AND s.dt = q.dt
