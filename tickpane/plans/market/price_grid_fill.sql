WITH candidates AS (
    SELECT *, unnest(range((t + 9999999) // 10000000 * 10000000, t + 300000000, 10000000)) AS grid FROM used_ticks
)
SELECT symbol, make_timestamptz(grid) AS grid_time, tick_id, price, (grid - t) // 1000 AS age_ms
FROM candidates
QUALIFY row_number() OVER (PARTITION BY symbol, grid ORDER BY t DESC, tick_id DESC) = 1
