SELECT symbol, make_timestamptz(t // 60000000 * 60000000) AS bar_start,
       first(price ORDER BY t, tick_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY t, tick_id) AS close_price, count(*) AS n_ticks
FROM used_ticks
GROUP BY symbol, bar_start
