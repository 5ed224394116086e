-- Per ticker: the exact count of one-day returns (the percentiles are approximate).
SELECT ticker, count(ret_1d) AS n FROM gold WHERE ret_1d IS NOT NULL GROUP BY ticker
