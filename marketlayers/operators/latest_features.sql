-- The 20 newest rows across tickers.
SELECT * FROM gold ORDER BY dt DESC, ticker LIMIT 20
