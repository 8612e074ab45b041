WITH points AS (
    SELECT symbol, grid, arg_max(price, (t, tick_id)) FILTER (t >= grid - 60000000) AS close_price,
           avg(price) AS avg_price, stddev_samp(price) AS std_price,
           count(*) >= 10 AND min(price) < max(price) AS is_usable
    FROM (SELECT *, unnest(range((t // 10000000 + 1) * 10000000, t + 900000001, 10000000)) AS grid FROM used_ticks)
    GROUP BY symbol, grid
),
cases AS (
    SELECT here.symbol, round((here.close_price - here.avg_price) / here.std_price, 6) AS score,
           ln(later.close_price / here.close_price) AS change
    FROM points here JOIN points later ON later.symbol = here.symbol AND later.grid = here.grid + 300000000
    WHERE here.is_usable AND change IS NOT NULL
)
SELECT symbol, CASE WHEN score >= 2 THEN 'high' WHEN score <= -2 THEN 'low' ELSE 'normal' END AS band,
       count(*) AS n_cases, count(*) FILTER (change > 0) AS n_up, count(*) FILTER (change < 0) AS n_down,
       avg(change) AS avg_return
FROM cases
GROUP BY symbol, band
