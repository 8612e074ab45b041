SELECT window_label, score_time AS doc_id, count(DISTINCT symbol) AS n_symbols, count(*) AS n_entries,
       arg_max(symbol, msg_offset) AS surviving_symbol
FROM routed_scores
GROUP BY ALL
HAVING n_symbols > 1
