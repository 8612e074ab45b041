SELECT symbol, window_start, window_label, avg_price, std_price, msg_offset, n_revisions
FROM last_stats
