WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY t, tick_id)
            - row_number() OVER (PARTITION BY symbol, price ORDER BY t, tick_id) AS run
    FROM used_ticks
)
SELECT first(tick_id ORDER BY t, tick_id) AS first_tick_id, symbol, price,
       min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS n_ticks
FROM numbered
GROUP BY symbol, price, run
HAVING count(*) >= 5 AND max(t) - min(t) >= 60000000
