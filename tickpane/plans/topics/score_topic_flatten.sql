SELECT *,
       CASE WHEN window_label IS NULL OR window_label NOT IN (SELECT window_label FROM window_lengths) THEN 'unrouted'
            WHEN symbol IS NULL OR score_time IS NULL THEN 'no_key'
            WHEN row_number() OVER newest_first > 1 THEN 'overwritten'
            ELSE 'loaded' END AS outcome
FROM score_entries
WINDOW newest_first AS (PARTITION BY window_label, symbol, score_time ORDER BY msg_offset DESC, entry_index DESC)
