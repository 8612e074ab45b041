SELECT window_label, symbol, count(*) AS n_documents,
       count(*) FILTER (zscore_price IS NULL OR NOT isfinite(zscore_price)) AS n_invalid,
       count(*) FILTER (zscore_price = 0) AS n_zero,
       avg(score) AS avg_score, stddev_samp(score) AS std_score,
       count(*) FILTER (abs(score) >= 2) AS n_beyond_2, count(*) FILTER (abs(score) >= 3) AS n_beyond_3
FROM (SELECT *, CASE WHEN isfinite(zscore_price) AND zscore_price <> 0 THEN zscore_price END AS score
      FROM score_documents)
GROUP BY ROLLUP (window_label, symbol)
