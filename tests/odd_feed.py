"""Generate a small synthetic feed covering edge cases. The malformed message bodies are intentional."""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta, timezone

from tests.builders import (
    EPOCH_OFFSET_SECONDS,
    timestamp_at,
    score_body,
    stats_body,
    text_at,
    make_tick_body,
)
from tickpane.windows import WINDOW_LABELS

# Ticks per minute and starting price by symbol. The first symbol is a hot key with over a third of the rows.
_MARKETS = {
    "HOT": (14, 41_000.0),
    "hot": (3, 0.002),
    'Q"\\é ': (3, 12.5),
    "ＷＩＤＥ": (2, 700.0),
    "FLAT": (4, 90_000.0),
}
_MINUTES = range(-70, 50)
_EDGE_CASE_NUMBERS = (None, 0.0, -0.0, -3.0, math.nan, math.inf, -math.inf)
_INVALID_WINDOW_LABELS = (None, "2h", "1M", " 5m")
_MALFORMED_BODIES = (
    None,
    b"",
    b"{}",
    b"[]",
    b"null",
    b'{"symbol": "HOT", "pri',
    b"<html>",
    b'{"symbol":"\xff"}',
)


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the rows of every feed table, keyed by table name."""
    rng = random.Random(7)
    arrivals = sorted(
        ((tick, _sample_arrival_time(rng, tick[1])) for tick in _generate_ticks(rng)),
        key=lambda pair: pair[1],
    )
    # IDs start negative, have gaps and end far beyond the 32-bit range.
    ids = [
        index * 3 - 50 if index < len(arrivals) - 20 else index * 10**15
        for index in range(len(arrivals))
    ]
    tick_rows = [
        (tick_id, *tick, arrival) for tick_id, (tick, arrival) in zip(ids, arrivals)
    ]
    window_keys = [
        (symbol, time)
        for _, symbol, time, _, _ in tick_rows
        if time is not None and time % 10 == 0
    ]
    window_keys = [
        *dict.fromkeys(window_keys),
        ("HOT", 12.3),
        (None, 10),
        ("HOT", None),
        ("UNSEEN", 20),
    ]
    return {
        "ticks": [
            (tick_id, symbol, price, timestamp_at(time), timestamp_at(arrival))
            for tick_id, symbol, time, price, arrival in tick_rows
        ],
        "tick_reviews": [
            (review_id, rng.choice([*ids, -1]), rng.choice([True, False, None]))
            for review_id in range(400)
        ],
        "quote_responses": _responses(tick_rows),
        "tick_messages": _build_topic_rows(
            [(arrival, make_tick_body(*tick)) for tick, arrival in arrivals]
        ),
        "stats_messages": _build_topic_rows(
            _generate_window_messages(
                rng,
                window_keys,
                stats_body,
                lambda: (rng.uniform(1, 5e4), rng.random()),
            )
        ),
        "score_messages": _build_topic_rows(
            _generate_window_messages(
                rng, window_keys, score_body, lambda: (rng.gauss(0, 2),)
            )
        ),
        "score_documents": _generate_score_documents(rng, window_keys),
        "events": [
            (tick_id // 6, timestamp_at(time), symbol, price)
            for tick_id, symbol, time, price, _ in tick_rows
        ],
    }


def _generate_ticks(rng: random.Random) -> list[tuple]:
    ticks, market_log_return = [], 0.0
    for minute in _MINUTES:
        market_log_return += rng.gauss(0.003 if 0 <= minute < 8 else 0, 0.001)
        for symbol, (ticks_per_minute, start_price) in _MARKETS.items():
            if symbol == "ＷＩＤＥ" and -30 <= minute < -20:
                continue
            for _ in range(ticks_per_minute):
                time = minute * 60 + rng.choice(
                    [rng.randrange(6) * 10, *[rng.randrange(600) / 10] * 6]
                )
                market_price = float(
                    f"{start_price * math.exp(market_log_return + rng.gauss(0, 2e-4)):.6g}"
                )
                price = (
                    start_price + rng.randrange(3) / 100
                    if symbol == "FLAT"
                    else market_price
                )
                is_stale = symbol == "hot" and -3 <= minute < 3
                ticks.append(
                    (
                        symbol,
                        time,
                        (
                            start_price
                            if is_stale
                            else price * (10 if rng.random() < 0.002 else 1)
                        ),
                    )
                )
    edge_price_ticks = [
        ("ODD", index * 20, price)
        for index, price in enumerate([1.0, *_EDGE_CASE_NUMBERS, 2.0, math.inf, None])
    ]
    edge_key_ticks = [
        (None, 10, 1.0),
        ("HOT", None, 1.0),
        (None, None, None),
        ("", 0, 5.0),
        ("X" * 300, -0.000001, 5.0),
    ]
    boundary_ticks = [
        ("EDGE", time, 7.0)
        for time in (-3600, -60, 0, 60, 120, 180.000001, 420, 720, 3600)
    ]
    same_time_ticks = [("HOT", 12.3, 41_000.0)] * 60 + [
        ("HOT", 30, 41_000.0 + cents / 100) for cents in range(5)
    ]
    epoch_ticks = [
        (symbol, EPOCH_OFFSET_SECONDS + time, 1.0 + time)
        for symbol in _MARKETS
        for time in (0, 5)
    ]
    return (
        ticks
        + edge_price_ticks
        + edge_key_ticks
        + boundary_ticks
        + same_time_ticks
        + epoch_ticks
        + rng.sample(ticks, 40)
    )


def _sample_arrival_time(rng: random.Random, event_time: float | None) -> float:
    return (event_time or 0) + rng.choices(
        [0.2, -2, 10, 10.000001, 45, 700, 4000], [90, 2, 2, 2, 2, 1, 1]
    )[0]


def _responses(ticks: list[tuple]) -> list[tuple]:
    tick_responses = [
        (
            tick_id,
            symbol,
            f'{{"symbol":"ANY","price":"{json.dumps(price)}"}}',
            timestamp_at(time + 0.04),
        )
        for tick_id, symbol, time, price, _ in ticks
        if symbol is not None and time is not None
    ]
    prices = [
        '" 2.5 "',
        '"1e3"',
        '"+4"',
        "7",
        '""',
        '"12,50"',
        '"1.5f"',
        "null",
        "true",
        '{"usd":1}',
        "[1]",
    ]
    payloads = [
        None,
        "",
        "<html>",
        '{"price":"1.',
        '{"code":-1}',
        "[]",
        *[f'{{"price":{price}}}' for price in prices],
    ]
    return (
        tick_responses
        + tick_responses[:5]
        + [
            (-1000 - index, "ODD", payload, timestamp_at(-600))
            for index, payload in enumerate(payloads)
        ]
    )


def _generate_window_messages(
    rng: random.Random, window_keys: list[tuple], make_body, sample_metrics
) -> list[tuple]:
    def generate_entry() -> tuple:
        label = rng.choice(
            _INVALID_WINDOW_LABELS if rng.random() < 0.1 else WINDOW_LABELS
        )
        return label, *[
            rng.choice(_EDGE_CASE_NUMBERS) if rng.random() < 0.1 else metric
            for metric in sample_metrics()
        ]

    messages = []
    for symbol, time in window_keys:
        for revision in range(3 if time == 12.3 else rng.randrange(4)):
            body = make_body(
                symbol, time, *[generate_entry() for _ in range(rng.randrange(8))]
            )
            if time is not None and rng.random() < 0.1:
                body = body.replace(text_at(time), _format_with_utc_offset(time))
            messages.append(((time or 0) + rng.choice([10, 10, 300]) * revision, body))
    return sorted(messages)


def _build_topic_rows(messages: list[tuple]) -> list[tuple]:
    all_messages = [(-5, body) for body in _MALFORMED_BODIES] + messages + messages[-3:]
    return [
        (index * 2 - 9, timestamp_at(arrival), body)
        for index, (arrival, body) in enumerate(all_messages)
    ]


def _generate_score_documents(
    rng: random.Random, window_keys: list[tuple]
) -> list[tuple]:
    keys = [
        (symbol, text_at(time))
        for symbol, time in window_keys
        if symbol is not None and time is not None
    ]
    keys += [("HOT", "pending"), ("HOT", _format_with_utc_offset(30))]
    edge_case_scores = [*_EDGE_CASE_NUMBERS, 3.0, 2.0]
    return [
        (
            time,
            time,
            symbol,
            label,
            rng.choice(edge_case_scores) if rng.random() < 0.08 else rng.gauss(0, 2),
        )
        for symbol, time in keys
        for label in WINDOW_LABELS
        if rng.random() < 0.95
    ]


def _format_with_utc_offset(seconds: float) -> str:
    return (
        timestamp_at(seconds)
        .astimezone(timezone(timedelta(hours=7)))
        .isoformat(timespec="milliseconds")
    )
