"""Streaming job that generates alerts from tick messages.

One query finalises baselines from pane state. A second joins them to the buffered ticks and applies a cooldown to
the breaches, using keyed state that holds each symbol's last alert time. A baseline is emitted only once the pane
it applies to is also complete, so each batch contains a symbol's breaches for whole panes, all later than those of
previous batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickpane import schemas
from tickpane.functions.times import floor_time, to_micros
from tickpane.operators.alerts import DEFAULT_ALERT_RULE, AlertRule
from tickpane.operators.messages import decode_ticks
from tickpane.operators.moving_stats import to_window_stats
from tickpane.operators.ticks import filter_plausible_ticks
from tickpane.sources.topics import Topic
from tickpane.streaming.runtime import Run
from tickpane.streaming.scores import JOIN_KEY, JoinLimits
from tickpane.streaming.window_state import (
    Emit,
    to_pandas_safe_timestamp,
    aggregate_streaming_windows,
)
from tickpane.windows import SLIDE_DURATION, Windows, format_duration

_LATE_TICK_GROUPS = 1024
# Spark pads a stateful function's rows with nulls, which would make pandas coerce integer columns to float.
_LOSSLESS_DTYPES = {"msg_offset": object, "instant": object}


def start_alerts(
    prices: Topic,
    path: str,
    run: Run,
    lateness: timedelta,
    rule: AlertRule = DEFAULT_ALERT_RULE,
    salt_buckets: int = 1,
) -> list[StreamingQuery]:
    """Append each alert exactly once to the table at ``path``.

    A pane's ticks are evaluated when the latest tick is ``lateness`` past the pane's end, so ``lateness`` is both
    the alert latency and the allowed lateness. A later tick still contributes to open baselines but raises no
    alert; :func:`start_late_ticks` records those. ``salt_buckets`` spreads the ticks of one symbol and pane to
    reduce join skew.
    """
    spark = _read_plausible_ticks(prices).sparkSession
    windows = Windows((format_duration(rule.baseline),))
    baseline_run = run.stage("baselines")
    alert_run = run.stage("alerts")
    baselines_path = f"{run.checkpoint}/closed-baselines"
    closed_windows = aggregate_streaming_windows(
        _read_plausible_ticks(prices),
        baseline_run,
        windows,
        lateness + SLIDE_DURATION,
        Emit.CLOSED,
    )
    baseline_query = baseline_run.append_to(
        to_window_stats(closed_windows, windows), baselines_path
    )

    baselines = spark.readStream.schema(schemas.WINDOW_STATS_SCHEMA).parquet(
        baselines_path
    )
    ticks, baselines = JoinLimits(
        lateness + SLIDE_DURATION, timedelta(), lanes=salt_buckets
    ).in_lanes(
        _read_plausible_ticks(prices).withColumn(
            "event_time", floor_time("event_time", SLIDE_DURATION)
        ),
        baselines.drop("window_start").withColumnRenamed("window_end", "window_start"),
        alert_run,
    )
    breaches = rule.breaches(
        ticks.join(baselines.withColumnRenamed("window_start", "event_time"), JOIN_KEY)
    )
    alerts = _apply_cooldown(
        breaches.select("msg_offset", "symbol", "instant", "price", "zscore_price"),
        rule,
    )
    return [baseline_query, alert_run.append_to(_with_event_time(alerts), path)]


def start_late_ticks(
    prices: Topic, path: str, run: Run, lateness: timedelta
) -> StreamingQuery:
    """Append late ticks to the table at ``path``.

    A tick is late if an earlier batch advanced event time at least ``lateness`` past the end of its pane.
    """
    pane_micros = to_micros(SLIDE_DURATION)

    def filter_late(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        cutoff_micros = (
            1000 * state.getCurrentWatermarkMs() // pane_micros * pane_micros
        )
        for pdf in pdf_iter:
            yield pdf.loc[
                (pdf["instant"] < cutoff_micros) & (cutoff_micros > 0), columns
            ].astype(_LOSSLESS_DTYPES)

    ticks = _read_plausible_ticks(prices).select(
        "msg_offset", "symbol", "instant", "price"
    )
    columns = ticks.columns
    # Without an event-time timeout, Spark passes late rows to the function instead of dropping them.
    late_ticks = (
        run.watermarked(ticks, to_pandas_safe_timestamp(F.col("instant")), lateness)
        .withColumn("group", F.pmod(F.hash("msg_offset"), _LATE_TICK_GROUPS))
        .groupBy("group")
        .applyInPandasWithState(
            filter_late,
            ticks.schema,
            "unused INT",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return run.append_to(_with_event_time(late_ticks), path)


def _read_plausible_ticks(prices: Topic) -> DataFrame:
    """Stream plausible ticks, adding ``instant``: the event time in epoch microseconds, safe to convert to pandas."""
    return filter_plausible_ticks(decode_ticks(prices.stream())).withColumn(
        "instant", F.unix_micros("event_time")
    )


def _with_event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("instant", F.timestamp_micros("instant")).withColumnRenamed(
        "instant", "event_time"
    )


def _apply_cooldown(breaches: DataFrame, rule: AlertRule) -> DataFrame:
    def deduplicate_by_time(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.sort_values(["instant", "msg_offset"]).drop_duplicates("instant")

    def emit_alerts(
        _: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        candidates = deduplicate_by_time(pd.concat(map(deduplicate_by_time, pdf_iter)))
        alerts = candidates.iloc[
            rule.raised(
                candidates["instant"].to_numpy(), state.get[0] if state.exists else None
            )
        ]
        if len(alerts):
            state.update((int(alerts["instant"].iloc[-1]),))
            yield alerts.astype(_LOSSLESS_DTYPES)

    return breaches.groupBy("symbol").applyInPandasWithState(
        emit_alerts,
        breaches.schema,
        "last_alert BIGINT",
        "append",
        GroupStateTimeout.NoTimeout,
    )
