WITH dated AS (
    SELECT *, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date,
           price IS NOT NULL AND event_time IS NOT NULL AS is_whole,
           count(DISTINCT price) OVER (PARTITION BY symbol, arrival_date, event_time) AS n_prices
    FROM ticks
)
SELECT symbol, arrival_date, count(*) AS n_ticks,
       count(*) FILTER (price IS NULL) AS n_no_price,
       count(*) FILTER (event_time IS NULL) AS n_no_time,
       count(*) FILTER (NOT isfinite(price) OR price <= 0) AS n_bad_price,
       count(*) FILTER (epoch_us(event_time) % 100000 <> 0) AS n_off_step,
       count(*) FILTER (is_whole) - count(DISTINCT (event_time, price)) FILTER (is_whole) AS n_repeats,
       count(DISTINCT event_time) FILTER (n_prices > 1) AS n_conflicts
FROM dated
GROUP BY symbol, arrival_date
