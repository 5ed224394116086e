-- Per-ticker coverage of the raw bar table.
SELECT ticker,
       count(*) AS bronze_rows,
       count(*) FILTER (WHERE close > 0 AND open > 0 AND volume >= 0) AS clean_rows,
       min(dt) FILTER (WHERE close > 0 AND open > 0 AND volume >= 0) AS first_dt,
       max(dt) FILTER (WHERE close > 0 AND open > 0 AND volume >= 0) AS last_dt,
       arg_max(close, dt) FILTER (WHERE close > 0 AND open > 0 AND volume >= 0) AS last_close
FROM stored_bars
GROUP BY ticker
