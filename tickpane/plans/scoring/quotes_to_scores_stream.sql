WITH quoted AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, symbol, price, epoch_us(received_at) // 100000 * 100000 AS t
    FROM assessed_responses WHERE reason IS NULL
),
windows AS (
    SELECT tick.row_id, tick.symbol, tick.t, tick.price, window_label, avg(other.price) AS avg_price,
           CASE WHEN count(other.price) = 1 THEN NULL
                WHEN NOT bool_and(isfinite(other.price)) THEN 'NaN'::DOUBLE
                WHEN min(other.price) = max(other.price) THEN 0
                ELSE stddev_samp(other.price) FILTER (isfinite(other.price)) END AS std_price
    FROM quoted tick, window_lengths, quoted other
    WHERE tick.t % 10000000 = 0 AND other.symbol = tick.symbol AND other.t >= tick.t AND other.t < tick.t + length
      AND other.price IS NOT NULL
    GROUP BY ALL
)
SELECT window_label, symbol, strftime(make_timestamp(t), '%Y-%m-%dT%H:%M:%S.%gZ') AS score_time,
       max(CASE WHEN std_price > 0 THEN (price - avg_price) / std_price ELSE 0 END) AS zscore_price
FROM windows
GROUP BY ALL
