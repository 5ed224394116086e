-- Needed days (missing or restated) share a request when the next good day after them is the same.
WITH span AS (SELECT ticker, min(dt) AS a, max(dt) AS b FROM stored_bars GROUP BY ticker),
calendar AS (SELECT ticker, unnest(generate_series(a::TIMESTAMP, b::TIMESTAMP, INTERVAL 1 DAY))::DATE AS dt FROM span),
needed AS (
    SELECT ticker, dt, 1 AS missing, 0 AS restated FROM calendar
    WHERE isodow(dt) < 6 AND strftime(dt, '%m-%d') NOT IN ('01-01', '07-04', '12-25')
      AND (ticker, dt) NOT IN (SELECT (ticker, dt) FROM stored_bars)
    UNION ALL SELECT DISTINCT ticker, dt, 0, 1 FROM restated_bars),
good AS (SELECT ticker, dt FROM stored_bars s
         WHERE NOT EXISTS (SELECT 1 FROM restated_bars r WHERE r.ticker = s.ticker AND r.dt = s.dt)),
placed AS (SELECT n.*, g.dt AS next_good FROM needed n ASOF LEFT JOIN good g ON n.ticker = g.ticker AND n.dt < g.dt)
SELECT ticker, min(dt) AS start_date, (max(dt) + 1)::DATE AS end_date,
       sum(missing)::BIGINT AS missing, sum(restated)::BIGINT AS restated
FROM placed GROUP BY ticker, next_good
