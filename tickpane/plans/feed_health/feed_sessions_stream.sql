WITH gaps AS (
    SELECT *, epoch_us(event_time) AS t, t - lag(t) OVER (PARTITION BY symbol ORDER BY t, tick_id) AS gap
    FROM ticks WHERE symbol IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 60000000) OVER (PARTITION BY symbol ORDER BY t, tick_id) AS stretch FROM gaps
)
SELECT symbol, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS n_ticks,
       max(gap) FILTER (gap > 60000000) // 1000 AS outage_ms
FROM numbered
GROUP BY symbol, stretch
