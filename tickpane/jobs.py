"""Job entry points. Each job takes its settings and the addresses of its inputs and outputs.

A topic address is a directory or ``kafka://host:port/name``. A score store address is a directory or
``mongodb://host:port/database``. The CLI exposes every function in :data:`JOBS` by name.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickpane import schemas
from tickpane.operators.alerts import DEFAULT_ALERT_RULE, AlertRule
from tickpane.operators.moving_stats import to_stats_messages, compute_window_moments
from tickpane.operators.scoring import compute_forward_scores
from tickpane.operators.ticks import series_to_ticks
from tickpane.plans.results import write_and_read_back
from tickpane.plans.statistics.late_ticks import RepairableStats
from tickpane.sources.parquet import BATCH_BYTES, ParquetSource
from tickpane.sources.score_stores import (
    COLLECTION_PREFIX,
    ID_COLUMNS,
    ParquetScoreStore,
    open_score_store,
)
from tickpane.sources.topics import Start, open_topic
from tickpane.streaming.alerts import start_alerts, start_late_ticks
from tickpane.streaming.application import Topics, start_application
from tickpane.streaming.current_tables import (
    start_latest_prices,
    start_latest_stats,
    start_price_bars,
)
from tickpane.streaming.feed_health import start_deduplication, start_sessions
from tickpane.streaming.ingest import start_ingest
from tickpane.streaming.load import LoadProgress, start_load
from tickpane.streaming.runtime import Run
from tickpane.streaming.scores import (
    NUM_SHARDS,
    JoinLimits,
    start_final_scores,
    start_scores,
    start_unscored_ticks,
)
from tickpane.streaming.statistics import start_closed_windows, start_statistics
from tickpane.streaming.window_state import Emit
from tickpane.windows import (
    JOIN_LATENESS,
    WINDOW_LABELS,
    MINUTE,
    SLIDE_DURATION,
    STANDARD_WINDOWS,
    STATS_LATENESS,
    TICK_INTERVAL,
    Windows,
)


def extract(
    spark: SparkSession,
    responses: str,
    prices: str,
    quarantine: str,
    run: Run,
    step: timedelta = TICK_INTERVAL,
    max_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Convert raw ticker responses to tick messages and quarantine responses without a valid price."""
    responses_df = ParquetSource(
        spark, responses, schemas.QUOTE_RESPONSES_SCHEMA
    ).stream(max_bytes=max_bytes)
    return start_ingest(
        responses_df, open_topic(spark, prices, create=True), quarantine, run, step
    )


def statistics(
    spark: SparkSession,
    prices: str,
    stats: str,
    run: Run,
    windows: Windows = STANDARD_WINDOWS,
    lateness: timedelta = STATS_LATENESS,
    emit: Emit = Emit.UPDATES,
    start: Start | None = None,
) -> StreamingQuery:
    """Publish each symbol's moving averages and standard deviations as nested messages."""
    source = run.subscribe(open_topic(spark, prices), "prices", start)
    target = open_topic(spark, stats, create=True)
    return start_statistics(source, target, run, windows, lateness, emit)


def score(
    spark: SparkSession,
    prices: str,
    stats: str,
    scores: str,
    run: Run,
    tick_lateness: timedelta = JOIN_LATENESS,
    stats_lateness: timedelta = JOIN_LATENESS,
    grid: timedelta | None = None,
    max_ticks: int | None = None,
    start: Start | None = None,
) -> StreamingQuery:
    """Join each tick to the published windows that start at its timestamp, and publish the z-scores."""
    inputs = {"prices": prices, "stats": stats}
    sources = [
        run.subscribe(open_topic(spark, address), name, start)
        for name, address in inputs.items()
    ]
    target = open_topic(spark, scores, create=True)
    return start_scores(
        *sources,
        target,
        run,
        JoinLimits(tick_lateness, stats_lateness, grid),
        max_ticks,
    )


def load(
    spark: SparkSession,
    scores: str,
    store: str,
    run: Run,
    labels: tuple[str, ...] = WINDOW_LABELS,
    max_messages: int | None = None,
    max_bytes: int = BATCH_BYTES,
    start: Start | None = None,
    progress: str | None = None,
    collection_prefix: str = COLLECTION_PREFIX,
    id_columns: tuple[str, ...] = ID_COLUMNS,
) -> StreamingQuery:
    """Upsert score messages into one keyed collection per window label."""
    score_store = open_score_store(spark, store, collection_prefix, id_columns)
    load_progress = LoadProgress(spark, progress) if progress else None
    return start_load(
        open_topic(spark, scores),
        score_store,
        run,
        labels,
        max_messages,
        start,
        load_progress,
        max_bytes,
    )


def application(
    spark: SparkSession,
    responses: str,
    prices: str,
    stats: str,
    scores: str,
    store: str,
    quarantine: str,
    run: Run,
    windows: Windows = STANDARD_WINDOWS,
    lateness: timedelta = STATS_LATENESS,
    emit: Emit = Emit.CLOSED,
    max_messages: int | None = None,
    collection_prefix: str = COLLECTION_PREFIX,
    id_columns: tuple[str, ...] = ID_COLUMNS,
) -> list[StreamingQuery]:
    """Run the extract, statistics, score and load jobs together."""
    responses_df = ParquetSource(
        spark, responses, schemas.QUOTE_RESPONSES_SCHEMA
    ).stream()
    # Read from the earliest offset because a stage may publish before its downstream stage starts.
    topics = Topics(
        *[
            open_topic(spark, address, create=True, start="earliest")
            for address in (prices, stats, scores)
        ]
    )
    score_store = open_score_store(spark, store, collection_prefix, id_columns)
    return start_application(
        responses_df,
        topics,
        score_store,
        quarantine,
        run,
        windows,
        lateness,
        emit,
        max_messages,
    )


def closed_windows(
    spark: SparkSession,
    prices: str,
    output: str,
    run: Run,
    windows: Windows = STANDARD_WINDOWS,
    lateness: timedelta = STATS_LATENESS,
) -> StreamingQuery:
    """Append each window's statistics to a table once, after the window closes."""
    return start_closed_windows(
        open_topic(spark, prices), output, run, windows, lateness
    )


def final_scores(
    spark: SparkSession,
    prices: str,
    output: str,
    run: Run,
    windows: Windows = STANDARD_WINDOWS,
    lateness: timedelta = STATS_LATENESS,
    lanes: int = NUM_SHARDS,
) -> list[StreamingQuery]:
    """Score each tick after its window closes, using only the price topic."""
    return start_final_scores(
        open_topic(spark, prices), output, run, windows, lateness, lanes
    )


def unscored_ticks(
    spark: SparkSession,
    prices: str,
    stats: str,
    output: str,
    run: Run,
    tick_lateness: timedelta = JOIN_LATENESS,
    stats_lateness: timedelta = JOIN_LATENESS,
    slide: timedelta = SLIDE_DURATION,
    lanes: int = NUM_SHARDS,
) -> StreamingQuery:
    """Record ticks aligned to a window start that the score job drops because they have no matching statistics."""
    sources = open_topic(spark, prices), open_topic(spark, stats)
    return start_unscored_ticks(
        *sources,
        output,
        run,
        JoinLimits(tick_lateness, stats_lateness, lanes=lanes),
        slide,
    )


def alerts(
    spark: SparkSession,
    prices: str,
    output: str,
    late_ticks: str,
    run: Run,
    lateness: timedelta,
    baseline: timedelta = DEFAULT_ALERT_RULE.baseline,
    threshold: float = DEFAULT_ALERT_RULE.threshold,
    cooldown: timedelta = DEFAULT_ALERT_RULE.cooldown,
    lanes: int = 1,
) -> list[StreamingQuery]:
    """Write an alert when a price moves outside its trailing band, and record ticks that arrive too late to check."""
    topic = open_topic(spark, prices)
    rule = AlertRule(baseline=baseline, threshold=threshold, cooldown=cooldown)
    alert_queries = start_alerts(topic, output, run, lateness, rule, lanes)
    return [
        *alert_queries,
        start_late_ticks(topic, late_ticks, run.stage("late-ticks"), lateness),
    ]


def deduplicate(
    spark: SparkSession,
    prices: str,
    output: str,
    run: Run,
    lateness: timedelta = STATS_LATENESS,
) -> StreamingQuery:
    """Deduplicate ticks from the price topic and append them to a table."""
    return start_deduplication(open_topic(spark, prices), output, run, lateness)


def sessions(
    spark: SparkSession,
    ticks: str,
    output: str,
    run: Run,
    max_gap: timedelta = MINUTE,
    lateness: timedelta = STATS_LATENESS,
) -> StreamingQuery:
    """Record each symbol's sessions of uninterrupted polling."""
    return start_sessions(
        _make_archive_source(spark, ticks).stream(), output, run, max_gap, lateness
    )


def latest_prices(
    spark: SparkSession, ticks: str, output: str, run: Run, max_bytes: int = BATCH_BYTES
) -> StreamingQuery:
    """Maintain a table of the latest price for each symbol."""
    return start_latest_prices(
        _make_archive_source(spark, ticks).stream(max_bytes=max_bytes), output, run
    )


def latest_stats(
    spark: SparkSession, stats: str, output: str, run: Run, max_bytes: int = BATCH_BYTES
) -> StreamingQuery:
    """Maintain a table of the latest published revision of each window."""
    return start_latest_stats(open_topic(spark, stats), output, run, max_bytes)


def price_bars(
    spark: SparkSession,
    ticks: str,
    output: str,
    run: Run,
    length: timedelta = MINUTE,
    max_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Maintain a table of open, high, low and close (OHLC) bars."""
    return start_price_bars(
        _make_archive_source(spark, ticks).stream(max_bytes=max_bytes),
        output,
        run,
        length,
    )


def backfill_stats(
    spark: SparkSession, ticks: str, output: str, windows: Windows = STANDARD_WINDOWS
) -> None:
    """Overwrite a table with moving statistics computed from a tick archive."""
    RepairableStats(spark, output, windows).rebuild(
        _make_archive_source(spark, ticks).read()
    )


def backfill_stats_topic(
    spark: SparkSession, ticks: str, stats: str, windows: Windows = STANDARD_WINDOWS
) -> None:
    """Publish the completed windows of a tick archive as statistics messages."""
    open_topic(spark, stats).publish(
        to_stats_messages(
            compute_window_moments(_make_archive_source(spark, ticks).read(), windows),
            windows,
        )
    )


def backfill_scores(
    spark: SparkSession, ticks: str, output: str, windows: Windows = STANDARD_WINDOWS
) -> None:
    """Overwrite a table with scores computed from a tick archive, partitioned by window label."""
    write_and_read_back(
        compute_forward_scores(
            _make_archive_source(spark, ticks).read().drop("arrived_at"), windows
        ),
        output,
        "window_label",
    )


def score_series(
    spark: SparkSession,
    series: str,
    output: str,
    key: str,
    value: str,
    time: str,
    windows: Windows = STANDARD_WINDOWS,
    step: timedelta = TICK_INTERVAL,
) -> None:
    """Round and score any keyed time series as ticks, partitioning the output by window label."""
    ticks_df = series_to_ticks(spark.read.parquet(series), key, value, time, step)
    write_and_read_back(
        compute_forward_scores(ticks_df, windows), output, "window_label"
    )


def repair_stats(
    spark: SparkSession,
    ticks: str,
    output: str,
    windows: Windows = STANDARD_WINDOWS,
    defer: bool = False,
) -> None:
    """Merge late ticks into backfilled statistics that do not include them yet."""
    table = RepairableStats(spark, output, windows)
    table.merge_late(_make_archive_source(spark, ticks).read())
    if not defer:
        table.compact()


def restore_store(spark: SparkSession, documents: str, output: str) -> None:
    """Restore a Parquet score store from exported documents so the load job can resume from it."""
    ParquetScoreStore(spark, output).restore(
        ParquetSource(spark, documents, schemas.SCORE_DOCUMENTS_SCHEMA).read()
    )


def compact_store(spark: SparkSession, output: str) -> None:
    """Drop outdated versions from a Parquet score store, so that any Parquet reader sees each document once."""
    ParquetScoreStore(spark, output).compact()


def _make_archive_source(spark: SparkSession, path: str) -> ParquetSource:
    return ParquetSource(spark, path, schemas.TICKS_SCHEMA)


JOBS = (
    extract,
    statistics,
    score,
    load,
    application,
    closed_windows,
    final_scores,
    unscored_ticks,
    alerts,
    deduplicate,
    sessions,
    latest_prices,
    latest_stats,
    price_bars,
    backfill_stats,
    backfill_stats_topic,
    backfill_scores,
    score_series,
    repair_stats,
    restore_store,
    compact_store,
)
