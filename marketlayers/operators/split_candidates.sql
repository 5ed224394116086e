-- Clean bars whose close is within 10 % of 1/2, 1/3 or 2 times the close before.
SELECT *, close::DOUBLE / prev_close::DOUBLE AS ratio,
       CASE WHEN close * 20 BETWEEN prev_close * 9 AND prev_close * 11 THEN '1/2'
            WHEN close * 30 BETWEEN prev_close * 9 AND prev_close * 11 THEN '1/3'
            WHEN close * 10 BETWEEN prev_close * 18 AND prev_close * 22 THEN '2' END AS split
FROM (SELECT ticker, dt, close, lag(dt) OVER w AS prev_dt, lag(close) OVER w AS prev_close
      FROM all_bars WHERE close > 0 AND open > 0 AND volume >= 0
      WINDOW w AS (PARTITION BY ticker ORDER BY dt))
WHERE split IS NOT NULL
