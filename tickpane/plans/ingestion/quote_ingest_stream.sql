SELECT symbol, price,
       strftime(make_timestamp(epoch_us(received_at) // 100000 * 100000), '%Y-%m-%dT%H:%M:%S.%gZ') AS event_time
FROM assessed_responses
WHERE reason IS NULL
