WITH first_run AS (
    SELECT max(t) - 10000000 AS watermark FROM counted_topic_ticks WHERE arrived_at < TIMESTAMPTZ '2025-03-01 00:00:00Z'
)
SELECT symbol, make_timestamptz(start) AS window_start, window_label, count(*) AS n_ticks, avg(price) AS avg_price,
       CASE WHEN count(price) = 1 THEN NULL
            WHEN NOT bool_and(isfinite(price)) THEN 'NaN'::DOUBLE
            WHEN min(price) = max(price) THEN 0
            ELSE stddev_samp(price) FILTER (isfinite(price)) END AS std_price
FROM topic_memberships
WHERE arrived_at < TIMESTAMPTZ '2025-03-01 00:00:00Z'
   OR coalesce(start + length > (SELECT watermark FROM first_run), true)
GROUP BY symbol, start, window_label
