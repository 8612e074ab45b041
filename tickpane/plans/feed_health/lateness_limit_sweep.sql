WITH times AS (
    SELECT 'price' AS topic, msg_offset, t FROM topic_ticks UNION ALL SELECT 'stats', msg_offset, t FROM topic_stats
),
delays AS (
    SELECT topic, max(t) OVER (PARTITION BY topic ORDER BY msg_offset) - t AS delay FROM times WHERE t IS NOT NULL
),
limits AS (
    SELECT topic, unnest([1, 10, 30, 60, 300, 900, 3600]) AS limit_seconds
    FROM (VALUES ('price'), ('stats')) AS inputs(topic)
)
SELECT topic, limit_seconds, count(delay) AS n_messages,
       count(*) FILTER (delay > limit_seconds::BIGINT * 1000000) AS n_late, n_late / nullif(n_messages, 0) AS late_share
FROM limits LEFT JOIN delays USING (topic)
GROUP BY topic, limit_seconds
