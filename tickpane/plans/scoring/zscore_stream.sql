SELECT strftime(make_timestamp(t), '%Y-%m-%dT%H:%M:%S.%gZ') AS score_time, symbol, window_label,
       CASE WHEN std_price > 0 THEN (price - avg_price) / std_price ELSE 0 END AS zscore_price,
       count(*) OVER (PARTITION BY symbol, t) AS n_entries
FROM topic_ticks JOIN stats_entries USING (symbol, t)
