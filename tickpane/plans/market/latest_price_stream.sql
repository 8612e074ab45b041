SELECT symbol, tick_id, event_time, price, count(*) OVER (PARTITION BY symbol) AS n_ticks,
       max(t) OVER () - t > 60000000 AS is_quiet
FROM used_ticks
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY t DESC, tick_id DESC) = 1
