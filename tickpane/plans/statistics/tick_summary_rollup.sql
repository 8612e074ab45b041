WITH grains(grain, length) AS (VALUES ('10s', 10000000), ('1m', 60000000), ('1h', 3600000000), ('1d', 86400000000))
SELECT symbol, grain, make_timestamptz(t // length * length) AS bucket_start, count(*) AS n_ticks,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price,
       CASE WHEN count(price) = 1 THEN NULL
            WHEN NOT bool_and(isfinite(price)) THEN 'NaN'::DOUBLE
            WHEN min(price) = max(price) THEN 0
            ELSE stddev_samp(price) FILTER (isfinite(price)) END AS std_price
FROM used_ticks, grains
GROUP BY symbol, grain, bucket_start
