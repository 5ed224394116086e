-- Each logged quote with its ticker's newest gold row from before the quote's day.
SELECT q.ticker, q.price, q.volume, q.ts, q.source, g.dt AS feature_dt, g.ret_1d, g.ret_5d, g.ret_20d,
       g.vol_20d, g.ma_50, g.ma_200, g.vwap_10, g.vol_zscore, g.rsi_14
FROM quote_log q ASOF LEFT JOIN gold g ON q.ticker = g.ticker AND q.ts::DATE > g.dt
