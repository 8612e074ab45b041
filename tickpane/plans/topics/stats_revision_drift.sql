WITH windows AS (
    SELECT symbol, t, window_label, list(avg_price ORDER BY msg_offset, entry_index) AS means
    FROM stats_entries SEMI JOIN window_lengths USING (window_label)
    WHERE symbol IS NOT NULL AND t IS NOT NULL AND isfinite(avg_price) AND avg_price > 0
    GROUP BY ALL
)
SELECT symbol, window_label, count(*) AS n_windows, count(*) FILTER (len(means) > 1) AS n_revised,
       max(len(means)) AS max_revisions, avg(drift) AS avg_drift, max(drift) AS max_drift
FROM (SELECT *, abs(means[1] - means[-1]) / means[-1] AS drift FROM windows)
GROUP BY ALL
