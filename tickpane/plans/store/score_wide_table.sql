SELECT symbol, score_time,
       max(zscore_price) FILTER (window_label = '30s') AS z_30s,
       max(zscore_price) FILTER (window_label = '1m') AS z_1m,
       max(zscore_price) FILTER (window_label = '5m') AS z_5m,
       max(zscore_price) FILTER (window_label = '15m') AS z_15m,
       max(zscore_price) FILTER (window_label = '30m') AS z_30m,
       max(zscore_price) FILTER (window_label = '1h') AS z_1h,
       count(*) FILTER (isfinite(zscore_price))::INTEGER AS n_scores,
       count(*) FILTER (isfinite(zscore_price) AND abs(zscore_price) >= 3)::INTEGER AS n_extreme,
       first(window_label ORDER BY abs(zscore_price) DESC, length) FILTER (isfinite(zscore_price)) AS strongest_label
FROM score_documents JOIN window_lengths USING (window_label)
GROUP BY symbol, score_time
