WITH with_stats AS (SELECT DISTINCT symbol, t, true AS has_stats FROM topic_stats WHERE len(entries) > 0),
with_score AS (SELECT DISTINCT symbol, t, true AS has_score FROM topic_scores WHERE len(entries) > 0)
SELECT symbol, make_timestamptz(t // 3600000000 * 3600000000) AS hour_start, count(*) AS n_ticks,
       count(*) FILTER (t % 10000000 = 0) AS n_on_grid,
       count(*) FILTER (t % 10000000 = 0 AND has_stats) AS n_with_stats,
       count(*) FILTER (t % 10000000 = 0 AND has_score) AS n_with_score
FROM topic_ticks LEFT JOIN with_stats USING (symbol, t) LEFT JOIN with_score USING (symbol, t)
WHERE symbol IS NOT NULL AND t IS NOT NULL
GROUP BY symbol, hour_start
