WITH breaches AS (SELECT * FROM dated_documents WHERE abs(zscore_price) >= 3),
openings AS (
    SELECT symbol, window_label, t AS opened FROM breaches
    QUALIFY coalesce(t - lag(t) OVER (PARTITION BY symbol, window_label ORDER BY t) > 60000000, true)
)
SELECT breaches.symbol, breaches.window_label,
       make_timestamptz(opened) AS episode_start, make_timestamptz(max(t)) AS episode_end, count(*) AS n_breaches,
       first(zscore_price ORDER BY abs(zscore_price) DESC, t, zscore_price DESC) AS peak_score,
       make_timestamptz(first(t ORDER BY abs(zscore_price) DESC, t)) AS peak_time
FROM breaches
ASOF JOIN openings
  ON openings.symbol = breaches.symbol AND openings.window_label = breaches.window_label AND t >= opened
GROUP BY breaches.symbol, breaches.window_label, opened
