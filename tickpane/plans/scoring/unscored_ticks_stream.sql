SELECT msg_offset, symbol, event_time, price
FROM topic_ticks ANTI JOIN stats_entries USING (symbol, t)
WHERE symbol IS NOT NULL AND t % 10000000 = 0
