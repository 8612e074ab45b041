SELECT window_label, symbol, score_time,
       CASE WHEN doc_id IS NULL THEN 'missing'
            WHEN msg_offset IS NULL THEN 'store_only'
            WHEN topic.zscore_price IS DISTINCT FROM store.zscore_price THEN 'outdated' END AS status,
       topic.zscore_price AS topic_score, store.zscore_price AS stored_score
FROM last_scores topic FULL JOIN score_documents store USING (window_label, symbol, score_time)
WHERE status IS NOT NULL
