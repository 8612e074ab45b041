SELECT tick.msg_offset AS tick_offset, window_label, symbol, event_time, entry.msg_offset AS stats_offset,
       CASE WHEN std_price > 0 THEN (price - avg_price) / std_price ELSE 0 END AS zscore_price
FROM topic_ticks tick JOIN last_stats entry USING (symbol, t) JOIN window_lengths USING (window_label)
