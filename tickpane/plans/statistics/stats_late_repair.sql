WITH members AS (SELECT *, epoch_us(arrived_at) - t > 10000000 AS is_late FROM archive_memberships)
SELECT symbol, make_timestamptz(start) AS window_start, window_label,
       CASE WHEN bool_and(is_late) THEN 'inserted' ELSE 'updated' END AS merge_action,
       count(*) AS n_ticks, count(*) FILTER (is_late) AS n_late, avg(price) AS avg_price,
       CASE WHEN count(price) = 1 THEN NULL
            WHEN NOT bool_and(isfinite(price)) THEN 'NaN'::DOUBLE
            WHEN min(price) = max(price) THEN 0
            ELSE stddev_samp(price) FILTER (isfinite(price)) END AS std_price
FROM members
GROUP BY symbol, start, window_label
HAVING bool_or(is_late)
