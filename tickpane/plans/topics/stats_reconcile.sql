WITH compared AS (
    SELECT entry.symbol, window_start, window_label, entry.avg_price AS published_avg,
           count(price) AS n_ticks, avg(price) AS recomputed_avg
    FROM last_stats entry JOIN window_lengths USING (window_label)
    LEFT JOIN counted_topic_ticks tick ON tick.symbol = entry.symbol AND tick.t >= entry.t AND tick.t < entry.t + length
    GROUP BY ALL
)
SELECT *,
       CASE WHEN n_ticks = 0 THEN 'no_ticks'
            WHEN published_avg IS NULL OR NOT isfinite(published_avg) OR NOT isfinite(recomputed_avg)
            THEN 'not_comparable'
            WHEN abs(published_avg - recomputed_avg) <= 0.001 * abs(recomputed_avg) THEN 'agrees'
            ELSE 'differs' END AS status
FROM compared
