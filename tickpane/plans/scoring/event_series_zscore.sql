WITH series AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, event_id, event_type AS symbol, value AS price,
           epoch_us(ts) // 100000 * 100000 AS t
    FROM events
),
windows AS (
    SELECT tick.row_id, tick.event_id, tick.symbol, tick.t, tick.price, window_label, avg(other.price) AS avg_price,
           CASE WHEN count(other.price) = 1 THEN NULL
                WHEN NOT bool_and(isfinite(other.price)) THEN 'NaN'::DOUBLE
                WHEN min(other.price) = max(other.price) THEN 0
                ELSE stddev_samp(other.price) FILTER (isfinite(other.price)) END AS std_price
    FROM series tick, window_lengths, series other
    WHERE tick.t % 10000000 = 0 AND other.symbol = tick.symbol AND other.t >= tick.t AND other.t < tick.t + length
      AND other.price IS NOT NULL
    GROUP BY ALL
)
SELECT event_id, symbol, make_timestamptz(t) AS event_time, window_label,
       CASE WHEN std_price > 0 THEN (price - avg_price) / std_price ELSE 0 END AS zscore_price
FROM windows
