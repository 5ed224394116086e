-- New bars dated before their ticker's latest stored bar.
SELECT n.ticker, n.dt, n.seq, s.stored_last_dt
FROM new_bars n
JOIN (SELECT ticker, max(dt) AS stored_last_dt FROM stored_bars GROUP BY ticker) s
  ON s.ticker = n.ticker
WHERE n.dt < s.stored_last_dt
