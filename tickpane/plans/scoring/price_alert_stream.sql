WITH RECURSIVE used AS (SELECT *, t // 10000000 AS pane FROM counted_topic_ticks WHERE isfinite(price) AND price > 0),
baselines AS (
    SELECT symbol, pane, avg(price) AS avg_price, stddev_samp(price) AS std_price
    FROM (SELECT symbol, price, unnest(range(pane + 1, pane + 31)) AS pane FROM used)
    GROUP BY ALL HAVING count(*) >= 10 AND min(price) < max(price)
),
breaches AS MATERIALIZED (
    SELECT msg_offset, symbol, t, price, (price - avg_price) / std_price AS zscore_price
    FROM used JOIN baselines USING (symbol, pane)
    WHERE round(abs(zscore_price), 6) >= 3
),
alerts AS (
    SELECT symbol, min(t) AS t FROM breaches GROUP BY symbol
    UNION ALL
    SELECT breaches.symbol, min(breaches.t)
    FROM alerts JOIN breaches ON breaches.symbol = alerts.symbol AND breaches.t >= alerts.t + 300000000
    GROUP BY breaches.symbol
)
SELECT msg_offset, symbol, make_timestamptz(t) AS event_time, price, zscore_price
FROM breaches JOIN alerts USING (symbol, t)
QUALIFY row_number() OVER (PARTITION BY symbol, t ORDER BY msg_offset) = 1
