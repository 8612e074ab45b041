SELECT msg_offset, entry_index, window_start, symbol, window_label, avg_price, std_price
FROM stats_entries
