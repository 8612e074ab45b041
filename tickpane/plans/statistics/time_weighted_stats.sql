WITH stands AS (
    SELECT *, least(lead(t) OVER (PARTITION BY symbol ORDER BY t, tick_id), t + 60000000) AS replaced FROM used_ticks
),
weights AS (
    SELECT symbol, start, price, least(replaced, start + 300000000) - greatest(t, start) AS weight
    FROM (SELECT *, unnest(range(t // 10000000 * 10000000 - 290000000, replaced, 10000000)) AS start FROM stands)
    WHERE weight > 0
),
means AS (SELECT symbol, start, fsum(weight * price) / sum(weight) AS avg_price FROM weights GROUP BY ALL)
SELECT symbol, make_timestamptz(start) AS window_start, sum(weight) / 1e6 AS covered_seconds, avg_price,
       CASE WHEN min(price) = max(price) THEN 0
            ELSE sqrt(sum(weight * pow(price - avg_price, 2)) / sum(weight)) END AS std_price
FROM weights JOIN means USING (symbol, start)
GROUP BY symbol, start, avg_price
