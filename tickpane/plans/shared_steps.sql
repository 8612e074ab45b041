-- The six windows, with their lengths in microseconds.
window_lengths(window_label, length) AS (
    VALUES ('30s', 30000000), ('1m', 60000000), ('5m', 300000000),
           ('15m', 900000000), ('30m', 1800000000), ('1h', 3600000000)
)

counted_ticks AS (
    SELECT *, epoch_us(event_time) AS t FROM ticks
    WHERE symbol IS NOT NULL AND price IS NOT NULL AND event_time IS NOT NULL
)

used_ticks AS (
    SELECT * FROM counted_ticks WHERE isfinite(price) AND price > 0
)

minute_closes AS (
    SELECT symbol, t // 60000000 AS minute, last(price ORDER BY t, tick_id) AS close_price
    FROM used_ticks GROUP BY ALL
)

minute_returns AS (
    SELECT later.symbol, later.minute, earlier.close_price AS previous_close, later.close_price,
           ln(later.close_price / earlier.close_price) AS log_return
    FROM minute_closes later
    JOIN minute_closes earlier ON earlier.symbol = later.symbol AND earlier.minute = later.minute - 1
)

assessed_responses AS (
    SELECT * EXCLUDE (body, price_text),
           CASE WHEN regexp_full_match(price_text, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|infinity)')
                THEN TRY_CAST(price_text AS DOUBLE) END AS price,
           CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                WHEN price_text IS NULL THEN 'no_price'
                WHEN price IS NULL THEN 'bad_price' END AS reason
    FROM (SELECT *, TRY_CAST(payload AS JSON) AS body, trim(body ->> '$.price') AS price_text FROM quote_responses)
)

-- The only text that counts as a number is NaN or an infinity.
topic_ticks AS (
    SELECT msg_offset, arrived_at, body ->> '$.symbol' AS symbol,
           CASE WHEN json_type(body, '$.price') <> 'VARCHAR' OR NOT isfinite(number) THEN number END AS price,
           CASE WHEN json_type(body, '$.event_time') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(body ->> '$.event_time' AS BIGINT) * 1000000
                ELSE epoch_us(TRY_CAST(body ->> '$.event_time' AS TIMESTAMPTZ)) END AS t,
           make_timestamptz(t) AS event_time
    FROM (
        SELECT *, TRY_CAST(try(decode(msg_value)) AS JSON) AS body, TRY_CAST(body ->> '$.price' AS DOUBLE) AS number
        FROM tick_messages
    )
)

counted_topic_ticks AS (
    SELECT * FROM topic_ticks WHERE symbol IS NOT NULL AND price IS NOT NULL AND t IS NOT NULL
)

topic_stats AS (
    SELECT msg_offset, arrived_at, body ->> '$.symbol' AS symbol, json_extract(body, '$.windows[*]') AS entries,
           CASE WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(body ->> '$.timestamp' AS BIGINT) * 1000000
                ELSE epoch_us(TRY_CAST(body ->> '$.timestamp' AS TIMESTAMPTZ)) END AS t
    FROM (SELECT *, TRY_CAST(try(decode(msg_value)) AS JSON) AS body FROM stats_messages)
)

stats_entries AS (
    SELECT msg_offset, arrived_at, symbol, t, make_timestamptz(t) AS window_start, (place - 1)::INTEGER AS entry_index,
           entry ->> '$.window' AS window_label,
           CASE WHEN json_type(entry, '$.avg_price') <> 'VARCHAR' OR NOT isfinite(mean) THEN mean END AS avg_price,
           CASE WHEN json_type(entry, '$.std_price') <> 'VARCHAR' OR NOT isfinite(std) THEN std END AS std_price
    FROM (
        SELECT *, TRY_CAST(entry ->> '$.avg_price' AS DOUBLE) AS mean,
               TRY_CAST(entry ->> '$.std_price' AS DOUBLE) AS std
        FROM (SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
              FROM topic_stats)
    )
)

last_stats AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, t, window_label) AS n_revisions FROM stats_entries
    WHERE symbol IS NOT NULL AND t IS NOT NULL AND window_label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, t, window_label ORDER BY msg_offset DESC, entry_index DESC) = 1
)

topic_scores AS (
    SELECT msg_offset, arrived_at, body ->> '$.symbol' AS symbol, body ->> '$.timestamp' AS score_time,
           epoch_us(TRY_CAST(score_time AS TIMESTAMPTZ)) AS t, json_extract(body, '$.zscores[*]') AS entries
    FROM (SELECT *, TRY_CAST(try(decode(msg_value)) AS JSON) AS body FROM score_messages)
)

score_entries AS (
    SELECT msg_offset, (place - 1)::INTEGER AS entry_index, score_time, symbol, entry ->> '$.window' AS window_label,
           CASE WHEN json_type(entry, '$.zscore_price') <> 'VARCHAR' OR NOT isfinite(score)
                THEN score END AS zscore_price
    FROM (
        SELECT *, TRY_CAST(entry ->> '$.zscore_price' AS DOUBLE) AS score
        FROM (SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
              FROM topic_scores)
    )
)

routed_scores AS (
    SELECT * FROM score_entries SEMI JOIN window_lengths USING (window_label)
    WHERE symbol IS NOT NULL AND score_time IS NOT NULL
)

last_scores AS (
    SELECT * FROM routed_scores
    QUALIFY row_number() OVER (
        PARTITION BY window_label, symbol, score_time ORDER BY msg_offset DESC, entry_index DESC
    ) = 1
)

dated_documents AS (
    SELECT *, epoch_us(TRY_CAST(score_time AS TIMESTAMPTZ)) AS t FROM score_documents
    WHERE isfinite(zscore_price) AND t IS NOT NULL
)

-- Every tick once for each of its 669 windows.
archive_memberships AS (
    SELECT *, unnest(range(t // 10000000 * 10000000, t - length, -10000000)) AS start FROM counted_ticks, window_lengths
)

topic_memberships AS (
    SELECT *, unnest(range(t // 10000000 * 10000000, t - length, -10000000)) AS start
    FROM counted_topic_ticks, window_lengths
)

-- Both directions of every link.
linked_symbols AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_minutes,
           corr(a.log_return, b.log_return) AS correlation
    FROM minute_returns a JOIN minute_returns b ON a.minute = b.minute AND a.symbol <> b.symbol
    GROUP BY ALL
    HAVING n_minutes >= 30 AND round(correlation, 6) >= 0.6
       AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
)
