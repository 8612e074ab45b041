WITH versions AS (
    SELECT * FROM stats_entries SEMI JOIN window_lengths USING (window_label)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, window_label, arrived_at ORDER BY msg_offset DESC, entry_index DESC
    ) = 1
),
wanted AS (SELECT * FROM topic_ticks, window_lengths WHERE price IS NOT NULL)
SELECT tick.msg_offset AS tick_offset, tick.window_label, tick.symbol, entry.msg_offset AS stats_offset,
       CASE WHEN std_price > 0 THEN (price - avg_price) / std_price ELSE 0 END AS zscore_price
FROM wanted tick
ASOF JOIN versions entry
  ON entry.symbol = tick.symbol AND entry.window_label = tick.window_label AND tick.arrived_at >= entry.arrived_at
WHERE epoch_us(tick.arrived_at) - epoch_us(entry.arrived_at) <= 600000000
