WITH RECURSIVE clipped AS (
    SELECT symbol, t // 3600000000 AS hour, count(*) AS n_ticks, 0 AS n_rounds, list(price) AS prices
    FROM used_ticks GROUP BY symbol, hour
    UNION ALL
    SELECT symbol, hour, n_ticks, n_rounds + 1, inlying
    FROM (
        SELECT *, [price FOR price IN prices IF round(abs(price - mean) / std, 6) <= 3] AS inlying
        FROM (SELECT *, list_avg(prices) AS mean, list_stddev_samp(prices) AS std FROM clipped)
        WHERE list_min(prices) < list_max(prices)
    )
    WHERE len(inlying) < len(prices)
)
SELECT symbol, make_timestamptz(hour * 3600000000) AS hour_start, n_ticks, len(prices) AS n_kept, n_rounds,
       list_avg(prices) AS avg_price, list_stddev_samp(prices) AS std_price
FROM clipped
QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY symbol, hour)
