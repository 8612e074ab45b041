WITH means AS (
    SELECT symbol, grid, avg(price) FILTER (t >= grid - 60000000) AS fast_avg, avg(price) AS slow_avg
    FROM (SELECT *, unnest(range((t // 10000000 + 1) * 10000000, t + 900000001, 10000000)) AS grid FROM used_ticks)
    GROUP BY symbol, grid
)
SELECT symbol, make_timestamptz(grid) AS cross_time,
       CASE WHEN fast_avg > slow_avg THEN 'up' ELSE 'down' END AS direction, fast_avg, slow_avg
FROM means
WHERE abs(fast_avg - slow_avg) > 1e-9 * slow_avg
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY grid)
