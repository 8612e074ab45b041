SELECT msg_offset, symbol, price, event_time,
       CASE WHEN symbol IS NULL AND price IS NULL AND event_time IS NULL THEN 'unreadable'
            WHEN symbol IS NULL THEN 'no_symbol'
            WHEN price IS NULL THEN 'no_price'
            WHEN event_time IS NULL THEN 'no_time'
            ELSE 'ok' END AS status
FROM topic_ticks
