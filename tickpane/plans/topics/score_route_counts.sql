WITH routes AS (SELECT window_label AS route FROM window_lengths UNION ALL SELECT 'unrouted'),
entries AS (
    SELECT *, CASE WHEN length IS NULL THEN 'unrouted' ELSE window_label END AS route
    FROM score_entries LEFT JOIN window_lengths USING (window_label)
)
SELECT route, count(msg_offset) AS n_entries, count(DISTINCT msg_offset) AS n_messages,
       count(DISTINCT (symbol, score_time)) FILTER (symbol IS NOT NULL AND score_time IS NOT NULL) AS n_keys
FROM routes LEFT JOIN entries USING (route)
GROUP BY route
