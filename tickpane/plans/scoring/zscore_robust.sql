WITH bucketed AS (SELECT *, make_timestamptz(t // 900000000 * 900000000) AS bucket_start FROM used_ticks),
centred AS (SELECT *, median(price) OVER (PARTITION BY symbol, bucket_start) AS median_price FROM bucketed),
scaled AS (SELECT *, median(abs(price - median_price)) OVER (PARTITION BY symbol, bucket_start) AS mad FROM centred)
SELECT tick_id, symbol, bucket_start, median_price, mad,
       CASE WHEN mad = 0 THEN 0 ELSE 0.6745 * (price - median_price) / mad END AS robust_z
FROM scaled
