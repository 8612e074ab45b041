SELECT symbol, make_timestamptz(epoch_us(received_at) // 3600000000 * 3600000000) AS hour_start,
       count(*) AS n_responses,
       count(*) FILTER (reason = 'not_json') AS n_not_json,
       count(*) FILTER (reason = 'no_price') AS n_no_price,
       count(*) FILTER (reason = 'bad_price') AS n_bad_price,
       count(*) FILTER (reason IS NULL AND (TRY_CAST(payload AS JSON) ->> '$.symbol') <> symbol) AS n_other_symbol
FROM assessed_responses
GROUP BY ALL
