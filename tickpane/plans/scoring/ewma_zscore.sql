WITH RECURSIVE closes AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY bucket) AS place
    FROM (SELECT symbol, t // 10000000 AS bucket, last(price ORDER BY t, tick_id) AS close_price
          FROM used_ticks GROUP BY ALL)
),
smoothed AS (
    SELECT *, close_price AS m, 0::DOUBLE AS v, 0::DOUBLE AS zscore_price FROM closes WHERE place = 1
    UNION ALL
    SELECT closes.*, m + 0.1 * (closes.close_price - m), 0.9 * (v + 0.1 * pow(closes.close_price - m, 2)),
           CASE WHEN sqrt(v) <= 1e-7 * m THEN 0 ELSE (closes.close_price - m) / sqrt(v) END
    FROM smoothed JOIN closes ON closes.symbol = smoothed.symbol AND closes.place = smoothed.place + 1
)
SELECT symbol, make_timestamptz(bucket * 10000000) AS bucket_start, close_price,
       m AS ew_avg, sqrt(v) AS ew_std, zscore_price
FROM smoothed
