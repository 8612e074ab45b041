WITH members AS (
    SELECT *, (epoch_us(arrived_at) // 10000000 + 1) * 10000000 AS known FROM topic_memberships
    WHERE window_label IN ('30s', '1m')
),
revisions AS (SELECT DISTINCT symbol, start, window_label, known AS revised FROM members)
SELECT symbol, make_timestamptz(start) AS window_start, window_label, make_timestamptz(revised) AS known_at,
       count(DISTINCT known)::INTEGER AS revision, count(*) AS n_ticks, avg(price) AS avg_price,
       CASE WHEN count(price) = 1 THEN NULL
            WHEN NOT bool_and(isfinite(price)) THEN 'NaN'::DOUBLE
            WHEN min(price) = max(price) THEN 0
            ELSE stddev_samp(price) FILTER (isfinite(price)) END AS std_price
FROM revisions JOIN members USING (symbol, start, window_label)
WHERE known <= revised
GROUP BY symbol, start, window_label, revised
