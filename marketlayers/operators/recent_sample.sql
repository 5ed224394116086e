-- The six newest rows with close, RSI and volatility.
SELECT ticker, dt, close, rsi_14, vol_20d FROM gold ORDER BY dt DESC, ticker LIMIT 6
