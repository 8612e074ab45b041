"""Schemas for the feed tables, the job output tables and the JSON message bodies of the three topics."""

TOPIC_SCHEMA = "msg_offset BIGINT, arrived_at TIMESTAMP, msg_value BINARY"
QUOTE_RESPONSES_SCHEMA = (
    "quote_id BIGINT, symbol STRING, payload STRING, received_at TIMESTAMP"
)
TICKS_SCHEMA = "tick_id BIGINT, symbol STRING, price DOUBLE, event_time TIMESTAMP, arrived_at TIMESTAMP"
TICK_REVIEWS_SCHEMA = "review_id BIGINT, tick_id BIGINT, is_bad BOOLEAN"
SCORE_DOCUMENTS_SCHEMA = "doc_id STRING, score_time STRING, symbol STRING, window_label STRING, zscore_price DOUBLE"
WINDOW_STATS_SCHEMA = (
    "symbol STRING, window_start TIMESTAMP, window_label STRING, window_end TIMESTAMP, "
    "n_ticks BIGINT, avg_price DOUBLE, std_price DOUBLE"
)
FINAL_SCORES_SCHEMA = "msg_offset BIGINT, window_label STRING, symbol STRING, event_time TIMESTAMP, zscore_price DOUBLE"
ALERTS_SCHEMA = "msg_offset BIGINT, symbol STRING, event_time TIMESTAMP, price DOUBLE, zscore_price DOUBLE"
LOAD_PROGRESS_SCHEMA = (
    "batch_number INT, first_offset BIGINT, last_offset BIGINT, n_messages BIGINT, n_waiting BIGINT, "
    "n_inserted BIGINT, n_replaced BIGINT, n_documents BIGINT"
)
LATEST_PRICES_SCHEMA = (
    "symbol STRING, tick_id BIGINT, event_time TIMESTAMP, price DOUBLE, n_ticks BIGINT"
)
LATEST_STATS_SCHEMA = (
    "symbol STRING, window_start TIMESTAMP, window_label STRING, avg_price DOUBLE, std_price DOUBLE, "
    "msg_offset BIGINT, entry_index INT, n_revisions BIGINT"
)
PRICE_BARS_SCHEMA = (
    "symbol STRING, bar_start TIMESTAMP, open_price DOUBLE, high_price DOUBLE, low_price DOUBLE, "
    "close_price DOUBLE, n_ticks BIGINT, opened DECIMAL(38, 0), closed DECIMAL(38, 0)"
)

# Wire format: the fields of each topic's JSON body, in serialisation order, and the
# timestamp format they use. A nested dictionary represents an array of objects with those fields.
TICK_BODY_SCHEMA = {"symbol": "STRING", "price": "DOUBLE", "event_time": "TIMESTAMP"}
STATS_BODY_SCHEMA = {
    "timestamp": "TIMESTAMP",
    "symbol": "STRING",
    "windows": {
        "window": "STRING",
        "avg_price": "DOUBLE",
        "std_price": "DOUBLE",
        "n_ticks": "BIGINT",
    },
}
SCORE_BODY_SCHEMA = {
    "timestamp": "STRING",
    "symbol": "STRING",
    "zscores": {"window": "STRING", "zscore_price": "DOUBLE"},
}
BODY_SCHEMAS = {
    "price": TICK_BODY_SCHEMA,
    "stats": STATS_BODY_SCHEMA,
    "score": SCORE_BODY_SCHEMA,
}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
