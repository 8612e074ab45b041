WITH shifted AS (SELECT *, min(previous_close) OVER (PARTITION BY symbol) AS base FROM minute_returns),
fits AS (
    SELECT symbol, base, count(*) AS n_pairs, regr_slope(close_price - base, previous_close - base) AS slope,
           regr_intercept(close_price - base, previous_close - base) AS intercept
    FROM shifted
    GROUP BY ALL HAVING count(*) >= 30 AND min(previous_close) < max(previous_close)
)
SELECT symbol, n_pairs, slope,
       CASE WHEN slope BETWEEN 0.0001 AND 0.9999 THEN base + intercept / (1 - slope) END AS long_run_price,
       CASE WHEN slope BETWEEN 0.0001 AND 0.9999 THEN ln(0.5) / ln(slope) END AS half_life_minutes
FROM fits
