SELECT symbol, make_timestamptz(start) AS window_start, window_label, make_timestamptz(start + length) AS window_end,
       count(*) AS n_ticks, avg(price) AS avg_price,
       CASE WHEN count(price) = 1 THEN NULL
            WHEN NOT bool_and(isfinite(price)) THEN 'NaN'::DOUBLE
            WHEN min(price) = max(price) THEN 0
            ELSE stddev_samp(price) FILTER (isfinite(price)) END AS std_price
FROM archive_memberships
GROUP BY symbol, start, window_label, length
