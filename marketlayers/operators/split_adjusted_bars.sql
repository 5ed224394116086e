-- Clean bars times the factors of all later splits of their ticker, in whole units of 0.0001.
SELECT ticker, dt,
       (((2 * (open * 10000)::HUGEINT * up + down) // (2 * down))::DECIMAL(38, 0) / 10000)::DECIMAL(18, 4) AS open,
       (((2 * (close * 10000)::HUGEINT * up + down) // (2 * down))::DECIMAL(38, 0) / 10000)::DECIMAL(18, 4) AS close,
       (2 * volume::HUGEINT * down + up) // (2 * up) AS volume
FROM (
    SELECT b.ticker, b.dt, b.open, b.close, b.volume,
           (2 ** count(*) FILTER (s.split = '2'))::HUGEINT AS up,
           (2 ** count(*) FILTER (s.split = '1/2') * 3 ** count(*) FILTER (s.split = '1/3'))::HUGEINT AS down
    FROM all_bars b LEFT JOIN splits s ON s.ticker = b.ticker AND s.dt > b.dt
    WHERE b.close > 0 AND b.open > 0 AND b.volume >= 0
    GROUP BY ALL
)
