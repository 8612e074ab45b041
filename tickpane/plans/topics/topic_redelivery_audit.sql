WITH messages AS (
    SELECT 'price' AS topic, tick_messages.*, symbol IS NOT NULL AND t IS NOT NULL AS is_keyed
    FROM tick_messages JOIN topic_ticks USING (msg_offset)
    UNION ALL
    SELECT 'stats', stats_messages.*, symbol IS NOT NULL AND t IS NOT NULL
    FROM stats_messages JOIN topic_stats USING (msg_offset)
    UNION ALL
    SELECT 'score', score_messages.*, symbol IS NOT NULL AND score_time IS NOT NULL
    FROM score_messages JOIN topic_scores USING (msg_offset)
),
delays AS (
    SELECT *, CASE WHEN is_keyed AND row_number() OVER copies > 1
                   THEN (epoch_us(arrived_at) - epoch_us(first(arrived_at) OVER copies)) // 1000 END AS delay
    FROM messages
    WINDOW copies AS (PARTITION BY topic, msg_value ORDER BY arrived_at, msg_offset)
)
SELECT topic, date_trunc('hour', arrived_at) AS hour_start, count(*) AS n_messages, count(delay) AS n_redeliveries,
       count(DISTINCT msg_value) FILTER (delay IS NOT NULL) AS n_bodies,
       min(delay) AS min_delay_ms, avg(delay) AS avg_delay_ms, max(delay) AS max_delay_ms
FROM delays
GROUP BY ALL
