-- Valid vendor re-deliveries of stored keys whose coerced values differ.
SELECT * FROM (
    SELECT c.seq, c.ticker, c.dt,
           list_filter([
               CASE WHEN c.open IS DISTINCT FROM s.open THEN 'open' END,
               CASE WHEN c.high IS DISTINCT FROM s.high THEN 'high' END,
               CASE WHEN c.low IS DISTINCT FROM s.low THEN 'low' END,
               CASE WHEN c.close IS DISTINCT FROM s.close THEN 'close' END,
               CASE WHEN c.volume IS DISTINCT FROM s.volume THEN 'volume' END
           ], lambda x: x IS NOT NULL) AS changed,
           s.close AS stored_close, c.close AS vendor_close
    FROM coerced c JOIN stored_bars s ON s.ticker = c.ticker AND s.dt = c.dt
    WHERE len(c.failed) = 0
) WHERE len(changed) > 0
