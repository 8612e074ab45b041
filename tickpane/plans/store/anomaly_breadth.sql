SELECT window_label, make_timestamptz(t // 60000000 * 60000000) AS minute_start,
       count(DISTINCT symbol) AS n_symbols,
       count(DISTINCT symbol) FILTER (zscore_price >= 3) AS n_high,
       count(DISTINCT symbol) FILTER (zscore_price <= -3) AS n_low,
       count(DISTINCT symbol) FILTER (abs(zscore_price) >= 3) / count(DISTINCT symbol) AS breadth
FROM dated_documents
GROUP BY window_label, minute_start
