-- The ten best correlated tickers of each, among pairs with 250 common days.
WITH pairs AS (
    SELECT a.ticker, b.ticker AS peer, corr(a.ret_1d, b.ret_1d) AS correlation, count(*) AS common
    FROM gold a JOIN gold b ON a.dt = b.dt AND a.ticker <> b.ticker
    WHERE a.ret_1d IS NOT NULL AND b.ret_1d IS NOT NULL
    GROUP BY a.ticker, b.ticker
    HAVING count(*) >= 250 AND min(a.ret_1d) < max(a.ret_1d) AND min(b.ret_1d) < max(b.ret_1d)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 12) DESC, peer)::INTEGER AS position FROM pairs)
SELECT ticker, position, peer, correlation, common FROM ranked WHERE position <= 10
