-- Clean bars with inconsistent prices or zero volume.
SELECT * FROM (
    SELECT ticker, dt, open, high, low, close, volume,
           list_filter([
               CASE WHEN high < low THEN 'high_below_low' END,
               CASE WHEN open < low OR open > high THEN 'open_outside' END,
               CASE WHEN close < low OR close > high THEN 'close_outside' END,
               CASE WHEN volume = 0 THEN 'zero_volume' END
           ], lambda x: x IS NOT NULL) AS issues
    FROM stored_bars
    WHERE close > 0 AND open > 0 AND volume >= 0
) WHERE len(issues) > 0
