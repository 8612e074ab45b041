SELECT DISTINCT symbol, event_time, price
FROM counted_topic_ticks
