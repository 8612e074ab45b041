WITH windows AS (
    SELECT tick.msg_offset, tick.symbol, tick.t, tick.price, window_label, avg(other.price) AS avg_price,
           CASE WHEN count(other.price) = 1 THEN NULL
                WHEN NOT bool_and(isfinite(other.price)) THEN 'NaN'::DOUBLE
                WHEN min(other.price) = max(other.price) THEN 0
                ELSE stddev_samp(other.price) FILTER (isfinite(other.price)) END AS std_price
    FROM counted_topic_ticks tick, window_lengths, counted_topic_ticks other
    WHERE tick.t % 10000000 = 0 AND other.symbol = tick.symbol AND other.t >= tick.t AND other.t < tick.t + length
      AND other.price IS NOT NULL AND tick.t + length <= (SELECT max(t) - 10000000 FROM counted_topic_ticks)
    GROUP BY ALL
)
SELECT msg_offset, window_label, symbol, make_timestamptz(t) AS event_time,
       CASE WHEN std_price > 0 THEN (price - avg_price) / std_price ELSE 0 END AS zscore_price
FROM windows
