WITH verdicts AS (
    SELECT tick_id, arg_max(is_bad, review_id) AS is_bad FROM tick_reviews WHERE is_bad IS NOT NULL GROUP BY ALL
),
cases AS (
    SELECT tick.tick_id, is_bad, window_label,
           round(abs((any_value(tick.price) - avg(other.price)) / stddev_samp(other.price)), 6) AS size
    FROM used_ticks tick JOIN verdicts USING (tick_id), window_lengths, used_ticks other
    WHERE other.symbol = tick.symbol
      AND other.t < tick.t // 10000000 * 10000000 AND other.t >= tick.t // 10000000 * 10000000 - length
    GROUP BY ALL
    HAVING min(other.price) < max(other.price)
)
SELECT window_label, threshold::INTEGER AS threshold, count(size) AS n_cases, count(*) FILTER (is_bad) AS n_bad,
       count(*) FILTER (size >= threshold) AS n_alarms, count(*) FILTER (is_bad AND size >= threshold) AS n_caught,
       n_caught / nullif(n_alarms, 0) AS alarm_precision, n_caught / nullif(n_bad, 0) AS alarm_recall
FROM window_lengths CROSS JOIN range(1, 11) thresholds(threshold) LEFT JOIN cases USING (window_label)
GROUP BY window_label, threshold
