"""Reconciliation of the statistics and score topics against each other, the price topic and the score store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpane.functions.moments import (
    merge_moments,
    aggregate_moments,
    coalesce_moments,
    zscore,
)
from tickpane.functions.numbers import is_finite
from tickpane.functions.times import (
    bucket_number,
    floor_time,
    is_epoch_aligned,
    parse_iso,
)
from tickpane.operators.anomalies import EXTREME_SCORE_THRESHOLD
from tickpane.operators.labels import has_label, unpivot_labels
from tickpane.operators.messages import (
    SCORE_KEY,
    STATS_KEY,
    STATS_VALUES,
    decode_scores,
    decode_stats,
    decode_ticks,
    entry_sort_key,
    get_latest_entries,
    get_latest_windows,
    filter_routable_entries,
    score_documents,
    explode_score_entries,
    explode_stats_entries,
)
from tickpane.operators.published_scores import join_tables_on_window_start
from tickpane.operators.sliding import (
    join_boundary_ticks,
    compute_pane_moments,
    aggregate_selected_windows,
)
from tickpane.operators.ticks import filter_complete_ticks, filter_timed_ticks
from tickpane.sources.scratch import materialise
from tickpane.windows import HOUR, WINDOW_LABELS, SLIDE_DURATION, Windows

UNROUTED = "unrouted"


def with_load_outcome(
    entries: DataFrame, labels: Sequence[str] = WINDOW_LABELS
) -> DataFrame:
    """Add the load job's ``outcome`` for each score entry: unrouted, no_key, overwritten or loaded."""
    join_keys = ["msg_offset", "entry_index"]
    # Join on the entry's unique offset and index to avoid skew from heavily repeated score keys.
    latest_entries = get_latest_entries(
        filter_routable_entries(entries, SCORE_KEY, labels), SCORE_KEY, []
    )
    latest_entries = latest_entries.select(*join_keys, F.lit(True).alias("wins"))
    outcome = (
        F.when(~has_label(labels).eqNullSafe(True), UNROUTED)
        .when(F.isnull("symbol") | F.isnull("score_time"), "no_key")
        .when(F.isnull("wins"), "overwritten")
        .otherwise("loaded")
    )
    return entries.join(latest_entries, join_keys, "left").select(
        *entries.columns, outcome.alias("outcome")
    )


def count_by_route(
    score_messages: DataFrame, labels: Sequence[str] = WINDOW_LABELS
) -> DataFrame:
    """Count entries, messages and distinct keys for each label's collection and ``unrouted``, including empty routes."""
    routes = F.explode(F.lit([*labels, UNROUTED])).alias("route")
    entry_routes = F.transform(
        "zscores.window",
        lambda label: F.when(label.isin(*labels), label).otherwise(UNROUTED),
    )
    is_first_in_message = (
        F.array_position("routes", F.col("route")) == F.col("position") + 1
    )
    key_counts = (
        decode_scores(score_messages)
        .select("symbol", "score_time", entry_routes.alias("routes"))
        .select("*", F.posexplode("routes").alias("position", "route"))
        .groupBy("route", "symbol", "score_time")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_if(is_first_in_message).alias("n_messages"),
        )
    )
    all_routes = score_messages.sparkSession.range(1).select(routes)
    zero_counts = all_routes.withColumns(
        {"n_entries": F.lit(0), "n_messages": F.lit(0)}
    )
    return (
        key_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("route")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            F.sum("n_messages").alias("n_messages"),
            F.count_if(F.isnotnull("symbol") & F.isnotnull("score_time")).alias(
                "n_keys"
            ),
        )
    )


def find_id_collisions(
    score_messages: DataFrame, labels: Sequence[str] = WINDOW_LABELS
) -> DataFrame:
    """Find timestamp strings shared by multiple symbols in a collection, and the symbol whose score came last."""
    key_counts = (
        filter_routable_entries(
            explode_score_entries(score_messages), SCORE_KEY, labels
        )
        .groupBy(*SCORE_KEY)
        .agg(F.count("*").alias("n_entries"), F.max("msg_offset").alias("msg_offset"))
    )
    return (
        key_counts.groupBy("window_label", F.col("score_time").alias("doc_id"))
        .agg(
            F.count("*").alias("n_symbols"),
            F.sum("n_entries").alias("n_entries"),
            F.max_by("symbol", "msg_offset").alias("surviving_symbol"),
        )
        .filter(F.col("n_symbols") > 1)
    )


def find_store_mismatches(
    score_messages: DataFrame,
    documents: DataFrame,
    labels: Sequence[str] = WINDOW_LABELS,
) -> DataFrame:
    """Find keys that differ between the topic and the store, labelled ``missing``, ``store_only`` or ``outdated``."""

    def prepare_join_side(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *SCORE_KEY,
            F.col("zscore_price").alias(f"{name}_score"),
            F.lit(True).alias(name),
        )

    topic_scores = prepare_join_side(score_documents(score_messages, labels), "topic")
    stored_scores = prepare_join_side(documents, "stored")
    status = (
        F.when(F.isnull("stored"), "missing")
        .when(F.isnull("topic"), "store_only")
        .when(~F.col("topic_score").eqNullSafe(F.col("stored_score")), "outdated")
    )
    return (
        topic_scores.join(stored_scores, list(SCORE_KEY), "full")
        .select(
            "window_label",
            "symbol",
            "score_time",
            status.alias("status"),
            "topic_score",
            "stored_score",
        )
        .filter(F.isnotnull("status"))
    )


def compute_score_coverage(
    tick_messages: DataFrame,
    stats_messages: DataFrame,
    score_messages: DataFrame,
    slide: timedelta = SLIDE_DURATION,
) -> DataFrame:
    """Count, per symbol and hour, all ticks, those aligned to a window start, and aligned ticks with statistics and scores."""
    is_aligned = is_epoch_aligned("event_time", slide)
    # Unaligned ticks match nothing, so they are pre-aggregated by hour before the shuffle.
    tick_time = F.when(is_aligned, F.col("event_time")).otherwise(
        floor_time("event_time", HOUR)
    )

    def to_events(df: DataFrame, time: Column, kind: Column) -> DataFrame:
        return df.select("symbol", time.alias("instant"), kind.alias("kind"))

    scored_at = parse_iso(F.col("score_time"))
    event_dfs = [
        to_events(
            filter_timed_ticks(decode_ticks(tick_messages)),
            tick_time,
            F.when(is_aligned, "on_grid").otherwise("off_grid"),
        ),
        to_events(
            decode_stats(stats_messages).filter(F.size("windows") > 0),
            F.col("window_start"),
            F.lit("stats"),
        ),
        to_events(
            decode_scores(score_messages).filter(F.size("zscores") > 0),
            scored_at,
            F.lit("score"),
        ),
    ]
    count_aggs = [
        F.count_if(F.col("kind") == kind).alias(kind)
        for kind in ("on_grid", "off_grid", "stats", "score")
    ]
    event_counts = (
        reduce(DataFrame.unionByName, event_dfs)
        .groupBy("symbol", "instant")
        .agg(*count_aggs)
    )

    def count_matched_ticks(kind: str) -> Column:
        return F.sum(F.when(F.col(kind) > 0, F.col("on_grid")).otherwise(0)).alias(
            f"n_with_{kind}"
        )

    n_ticks = F.col("on_grid") + F.col("off_grid")
    return (
        event_counts.filter(n_ticks > 0)
        .groupBy("symbol", floor_time("instant", HOUR).alias("hour_start"))
        .agg(
            F.sum(n_ticks).alias("n_ticks"),
            F.sum("on_grid").alias("n_on_grid"),
            count_matched_ticks("stats"),
            count_matched_ticks("score"),
        )
    )


def reconcile_means(
    tick_messages: DataFrame,
    stats_messages: DataFrame,
    labels: tuple[str, ...] = WINDOW_LABELS,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compare each window's latest published mean with the mean recomputed from the price topic.

    ``status`` is ``no_ticks``, ``not_comparable``, ``agrees`` (within the relative ``tolerance``) or ``differs``.
    """
    latest = materialise(
        get_latest_windows(stats_messages, labels, ["avg_price"]), "published-means"
    )
    ticks = filter_complete_ticks(decode_ticks(tick_messages))
    latest_with_pane = latest.withColumn(
        "pane", bucket_number("window_start", SLIDE_DURATION)
    )
    start_panes = latest_with_pane.select(
        "symbol", "pane", F.lit(True).alias("wanted")
    ).distinct()
    panes = compute_pane_moments(
        ticks, SLIDE_DURATION, F.lit(False).alias("wanted")
    ).unionByName(start_panes, allowMissingColumns=True)
    inner_ranges = {
        f"inner_{label}": range(1, span)
        for label, span in Windows(labels).spans.items()
    }
    joined = latest_with_pane.join(
        aggregate_selected_windows(panes, {"first_pane": range(1), **inner_ranges}),
        ["pane", "symbol"],
    )

    def build_comparison_struct(label: str) -> Column:
        comparison = F.struct(
            F.col(label)["avg_price"].alias("published_avg"),
            F.col(f"inner_{label}").alias("inner"),
        )
        return F.when(F.isnotnull(label), comparison).alias(label)

    comparisons = joined.select(
        "symbol", "window_start", "first_pane", *map(build_comparison_struct, labels)
    )
    windows = unpivot_labels(comparisons, labels, "sides").select(
        *STATS_KEY, "first_pane", "sides.*"
    )
    boundary_ticks = join_boundary_ticks(
        unpivot_labels(latest, labels).select(*STATS_KEY), ticks, SLIDE_DURATION, labels
    )
    boundary_moments = materialise(
        boundary_ticks.groupBy(*STATS_KEY).agg(
            aggregate_moments("price").alias("edges")
        ),
        "edge-moments",
    )

    outer_moments = F.when(
        is_epoch_aligned("window_start", SLIDE_DURATION), F.col("first_pane")
    ).otherwise(F.col("edges"))
    window_moments = merge_moments(
        coalesce_moments(F.col("inner")), coalesce_moments(outer_moments)
    )
    n_ticks = F.col("n_ticks")
    published_avg = F.col("published_avg")
    recomputed_avg = F.col("recomputed_avg")
    status = (
        F.when(n_ticks == 0, "no_ticks")
        .when(
            published_avg.isNull()
            | ~is_finite(published_avg)
            | ~is_finite(recomputed_avg),
            "not_comparable",
        )
        .when(
            F.abs(published_avg - recomputed_avg) <= tolerance * F.abs(recomputed_avg),
            "agrees",
        )
        .otherwise("differs")
    )
    return (
        windows.join(boundary_moments, list(STATS_KEY), "left")
        .withColumns(
            {
                "n_ticks": window_moments["n"],
                "recomputed_avg": F.when(
                    window_moments["n"] > 0, window_moments["mean"]
                ),
            }
        )
        .select(
            "symbol",
            "window_start",
            "window_label",
            published_avg,
            n_ticks,
            recomputed_avg,
            status.alias("status"),
        )
    )


def compute_revision_drift(
    stats_messages: DataFrame, labels: Sequence[str] = WINDOW_LABELS
) -> DataFrame:
    """Compute window revision counts and the drift between first and last means, per symbol and label.

    Drift is relative to the last mean. Only entries with a finite, positive mean are included.
    """
    entries = filter_routable_entries(
        explode_stats_entries(stats_messages), STATS_KEY, labels
    )
    first_avg, last_avg = (
        agg_func("avg_price", entry_sort_key()) for agg_func in (F.min_by, F.max_by)
    )
    windows = (
        entries.filter((F.col("avg_price") > 0) & is_finite("avg_price"))
        .groupBy(*STATS_KEY)
        .agg(
            F.count("*").alias("n_revisions"),
            (F.abs(first_avg - last_avg) / last_avg).alias("drift"),
        )
    )
    return windows.groupBy("symbol", "window_label").agg(
        F.count("*").alias("n_windows"),
        F.count_if(F.col("n_revisions") > 1).alias("n_revised"),
        F.max("n_revisions").alias("max_revisions"),
        F.avg("drift").alias("avg_drift"),
        F.max("drift").alias("max_drift"),
    )


def compute_early_score_errors(
    tick_messages: DataFrame,
    stats_messages: DataFrame,
    labels: Sequence[str] = WINDOW_LABELS,
    threshold: float = EXTREME_SCORE_THRESHOLD,
) -> DataFrame:
    """Compare z-scores computed from each window's first and last revisions, per symbol and label.

    A false alarm reaches ``threshold`` only in the first revision, and a missed alarm only in the last.
    Both scores must be finite.
    """
    agg_funcs = {"first": F.min_by, "last": F.max_by}
    revision_aggs = [
        F.struct(
            *[agg_func(name, entry_sort_key()).alias(name) for name in STATS_VALUES]
        ).alias(revision)
        for revision, agg_func in agg_funcs.items()
    ]
    windows = (
        filter_routable_entries(
            explode_stats_entries(stats_messages), STATS_KEY, labels
        )
        .groupBy(*STATS_KEY)
        .agg(*revision_aggs)
    )
    early_score, final_score = (
        zscore(
            F.col("price"),
            F.col(f"{revision}.avg_price"),
            F.col(f"{revision}.std_price"),
        )
        for revision in agg_funcs
    )
    error = F.abs(early_score - final_score)
    is_early_alarm = F.abs(early_score) >= threshold
    is_final_alarm = F.abs(final_score) >= threshold
    return (
        join_tables_on_window_start(decode_ticks(tick_messages), windows)
        .filter(is_finite(early_score) & is_finite(final_score))
        .groupBy("symbol", "window_label")
        .agg(
            F.count("*").alias("n_scores"),
            F.avg(error).alias("avg_error"),
            F.max(error).alias("max_error"),
            F.count_if(is_early_alarm & ~is_final_alarm).alias("n_false_alarms"),
            F.count_if(is_final_alarm & ~is_early_alarm).alias("n_missed"),
        )
    )
