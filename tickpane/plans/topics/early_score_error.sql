WITH scores AS (
    SELECT tick.msg_offset, symbol, window_label,
           list(CASE WHEN std_price > 0 THEN (price - avg_price) / std_price ELSE 0 END
                ORDER BY entry.msg_offset, entry_index) AS history
    FROM topic_ticks tick JOIN stats_entries entry USING (symbol, t) JOIN window_lengths USING (window_label)
    GROUP BY ALL
)
SELECT symbol, window_label, count(*) AS n_scores,
       avg(abs(early - settled)) AS avg_error, max(abs(early - settled)) AS max_error,
       count(*) FILTER (abs(early) >= 3 AND abs(settled) < 3) AS n_false_alarms,
       count(*) FILTER (abs(early) < 3 AND abs(settled) >= 3) AS n_missed
FROM (SELECT *, history[1] AS early, history[-1] AS settled FROM scores)
WHERE isfinite(early) AND isfinite(settled)
GROUP BY ALL
