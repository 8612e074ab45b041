WITH scores AS (
    SELECT tick_id, symbol, event_time, window_label,
           CASE WHEN min(price) OVER behind = max(price) OVER behind THEN 0
                ELSE (price - avg(price) OVER behind) / stddev_samp(price) OVER behind END AS score
    FROM used_ticks, window_lengths
    WINDOW behind AS (
        PARTITION BY symbol, window_label ORDER BY t // 10000000 * 10000000
        RANGE BETWEEN length PRECEDING AND 1 PRECEDING
    )
)
SELECT tick_id, symbol, event_time,
       max(score) FILTER (window_label = '30s') AS z_30s,
       max(score) FILTER (window_label = '1m') AS z_1m,
       max(score) FILTER (window_label = '5m') AS z_5m,
       max(score) FILTER (window_label = '15m') AS z_15m,
       max(score) FILTER (window_label = '30m') AS z_30m,
       max(score) FILTER (window_label = '1h') AS z_1h
FROM scores
GROUP BY ALL
