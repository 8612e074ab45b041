WITH behind AS (
    SELECT msg_offset, max(t) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM counted_topic_ticks
    QUALIFY front > t
)
SELECT msg_offset, symbol, event_time, (front - t) // 1000 AS behind_ms, count(*)::INTEGER AS n_windows_missed
FROM topic_memberships JOIN behind USING (msg_offset)
WHERE start + length <= front - 10000000
GROUP BY ALL
