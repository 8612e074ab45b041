WITH fronts AS (
    SELECT (SELECT max(t) FROM topic_ticks WHERE arrived_at < TIMESTAMPTZ '2025-03-01 00:00:00Z') AS of_ticks,
           (SELECT max(t) FROM topic_stats WHERE arrived_at < TIMESTAMPTZ '2025-03-01 00:00:00Z') AS of_stats
)
SELECT tick.msg_offset AS tick_offset, entry.msg_offset AS stats_offset, entry_index, window_label,
       CASE WHEN std_price > 0 THEN (price - avg_price) / std_price ELSE 0 END AS zscore_price
FROM topic_ticks tick JOIN stats_entries entry USING (symbol, t), fronts
WHERE greatest(tick.arrived_at, entry.arrived_at) < TIMESTAMPTZ '2025-03-01 00:00:00Z'
   OR of_ticks IS NULL OR of_stats IS NULL OR t > least(of_ticks, of_stats) - 1000000
