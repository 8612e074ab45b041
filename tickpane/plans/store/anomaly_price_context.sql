SELECT score.symbol, window_label, score_time, zscore_price, count(price) AS n_ticks,
       first(price ORDER BY tick.t, tick_id) AS first_price, last(price ORDER BY tick.t, tick_id) AS last_price,
       min(price) AS low_price, max(price) AS high_price,
       first(event_time ORDER BY price, tick.t) AS low_time, first(event_time ORDER BY price DESC, tick.t) AS high_time
FROM dated_documents score
JOIN window_lengths USING (window_label)
LEFT JOIN used_ticks tick ON tick.symbol = score.symbol AND tick.t >= score.t AND tick.t < score.t + length
WHERE abs(zscore_price) >= 3
GROUP BY ALL
