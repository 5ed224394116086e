-- Mean gain and mean loss of the one-bar return over 14 clean bars; a missing return counts as 0.
SELECT ticker, dt,
       avg(greatest(coalesce(one_bar, 0), 0)) OVER last_14 AS avg_gain,
       avg(greatest(-coalesce(one_bar, 0), 0)) OVER last_14 AS avg_loss
FROM (
    SELECT ticker, dt,
           close::DOUBLE / lag(close::DOUBLE) OVER (PARTITION BY ticker ORDER BY dt) - 1 AS one_bar
    FROM stored_bars
    WHERE close > 0 AND open > 0 AND volume >= 0
)
WINDOW last_14 AS (PARTITION BY ticker ORDER BY dt ROWS 13 PRECEDING)
