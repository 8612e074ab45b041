SELECT window_label, symbol, score_time, score_time AS doc_id, zscore_price FROM last_scores
UNION ALL
SELECT window_label, symbol, score_time, doc_id, zscore_price
FROM score_documents ANTI JOIN last_scores USING (window_label, symbol, score_time)
