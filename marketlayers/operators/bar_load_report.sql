-- Per ticker: requested rows split into invalid, repeats, already stored and inserted.
SELECT p.ticker,
       sum(n)::BIGINT AS requested,
       sum(n - valid)::BIGINT AS invalid,
       sum(greatest(valid - 1, 0))::BIGINT AS repeats,
       count(*) FILTER (WHERE valid > 0 AND s.ticker IS NOT NULL) AS stored,
       count(*) FILTER (WHERE valid > 0 AND s.ticker IS NULL) AS inserted
FROM (
    SELECT ticker, dt, count(*) AS n, count(*) FILTER (WHERE len(failed) = 0) AS valid
    FROM coerced WHERE seq IN (SELECT seq FROM requested)
    GROUP BY ticker, dt
) p
LEFT JOIN stored_bars s ON s.ticker = p.ticker AND s.dt = p.dt
GROUP BY p.ticker
