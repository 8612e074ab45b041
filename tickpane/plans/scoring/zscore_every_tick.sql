WITH windows AS (
    SELECT tick_id, symbol, step, price, window_label, avg(price) OVER ahead AS avg_price,
           CASE WHEN count(price) OVER ahead = 1 THEN NULL
                WHEN NOT bool_and(isfinite(price)) OVER ahead THEN 'NaN'::DOUBLE
                WHEN min(price) OVER ahead = max(price) OVER ahead THEN 0
                ELSE stddev_samp(price) FILTER (isfinite(price)) OVER ahead END AS std_price
    FROM (SELECT *, t // 100000 * 100000 AS step FROM counted_ticks), window_lengths
    WINDOW ahead AS (PARTITION BY symbol, window_label ORDER BY step RANGE BETWEEN CURRENT ROW AND length - 1 FOLLOWING)
),
scores AS (SELECT *, CASE WHEN std_price > 0 THEN (price - avg_price) / std_price ELSE 0 END AS score FROM windows)
SELECT tick_id, symbol, make_timestamptz(step) AS event_time,
       max(score) FILTER (window_label = '30s') AS z_30s,
       max(score) FILTER (window_label = '1m') AS z_1m,
       max(score) FILTER (window_label = '5m') AS z_5m,
       max(score) FILTER (window_label = '15m') AS z_15m,
       max(score) FILTER (window_label = '30m') AS z_30m,
       max(score) FILTER (window_label = '1h') AS z_1h
FROM scores
GROUP BY ALL
