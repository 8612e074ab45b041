SELECT symbol, window_label, make_timestamp(t)::DATE AS score_date,
       row_number() OVER (
           PARTITION BY symbol, window_label, score_date ORDER BY abs(zscore_price) DESC, t, score_time
       )::INTEGER AS place,
       score_time, zscore_price
FROM dated_documents
QUALIFY place <= 10
