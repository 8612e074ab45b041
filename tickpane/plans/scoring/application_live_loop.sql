WITH quoted AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, symbol, price, epoch_us(received_at) // 100000 * 100000 AS t,
           t // 1800000000 AS delivery
    FROM assessed_responses WHERE reason IS NULL
),
deliveries AS (
    SELECT delivery, lag(max(t) // 10000000 * 10000000) OVER (ORDER BY delivery) AS greatest_earlier_start
    FROM quoted GROUP BY delivery
),
revisions AS (
    SELECT tick.row_id, tick.symbol, tick.t, tick.price, window_label, deliveries.delivery,
           avg(other.price) AS avg_price,
           CASE WHEN count(other.price) = 1 THEN NULL
                WHEN NOT bool_and(isfinite(other.price)) THEN 'NaN'::DOUBLE
                WHEN min(other.price) = max(other.price) THEN 0
                ELSE stddev_samp(other.price) FILTER (isfinite(other.price)) END AS std_price
    FROM quoted tick, window_lengths, deliveries, quoted other
    WHERE tick.t % 10000000 = 0 AND other.symbol = tick.symbol AND other.t >= tick.t AND other.t < tick.t + length
      AND other.delivery <= deliveries.delivery AND tick.t >= coalesce(greatest_earlier_start, tick.t)
    GROUP BY ALL
    HAVING max(other.delivery) = deliveries.delivery
)
SELECT symbol, make_timestamptz(t) AS score_time, window_label,
       CASE WHEN std_price > 0 THEN (price - avg_price) / std_price ELSE 0 END AS zscore_price
FROM revisions
