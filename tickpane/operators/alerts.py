"""Alert on prices outside their trailing band, and evaluate how well the alert settings detect bad ticks."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpane.functions.moments import (
    round_for_threshold,
    has_variance,
    zscore_from_moments,
)
from tickpane.functions.times import bucket_number, to_micros
from tickpane.operators.labels import unpivot_labels
from tickpane.operators.published_scores import published_score
from tickpane.operators.sliding import compute_pane_moments, aggregate_selected_windows
from tickpane.operators.ticks import filter_plausible_ticks
from tickpane.sources.scratch import materialise
from tickpane.windows import MINUTE, SLIDE_DURATION, STANDARD_WINDOWS, Windows


@dataclass(frozen=True)
class AlertRule:
    """A rule that flags ticks at least ``threshold`` standard deviations from their baseline mean.

    The ``baseline`` window ends at the start of the tick's pane and needs at least ``min_prices`` prices with
    non-zero variance. A breach raises an alert unless the symbol's last alert was less than ``cooldown``
    earlier. Suppressed breaches do not extend the cooldown.
    """

    baseline: timedelta = 5 * MINUTE
    min_prices: int = 10
    threshold: float = 3.0
    cooldown: timedelta = 5 * MINUTE

    def __post_init__(self) -> None:
        if self.baseline < SLIDE_DURATION or self.baseline % SLIDE_DURATION:
            raise ValueError(
                f"the baseline must be a positive multiple of {SLIDE_DURATION}, not {self.baseline}"
            )

    def breaches(self, ticks_with_stats: DataFrame) -> DataFrame:
        """Add z-scores to ticks joined with their baseline statistics, and keep those that breach the threshold."""
        has_valid_baseline = (F.col("n_ticks") >= self.min_prices) & (
            F.col("std_price") > 0
        )
        scored = ticks_with_stats.filter(has_valid_baseline).select(
            "*", published_score()
        )
        return scored.filter(
            round_for_threshold(F.abs("zscore_price")) >= self.threshold
        )

    def raised(
        self, breach_times: np.ndarray, last_alert_time: int | None
    ) -> list[int]:
        """Return the indices of a symbol's breaches that raise an alert, given ascending epoch microseconds."""
        cooldown_micros = max(1, to_micros(self.cooldown))
        alert_indices = []
        index = (
            0
            if last_alert_time is None
            else np.searchsorted(breach_times, last_alert_time + cooldown_micros)
        )
        while index < len(breach_times):
            alert_indices.append(index)
            index = np.searchsorted(breach_times, breach_times[index] + cooldown_micros)
        return alert_indices


DEFAULT_ALERT_RULE = AlertRule()


def evaluate_alert_thresholds(
    ticks: DataFrame,
    verdicts: DataFrame,
    windows: Windows = STANDARD_WINDOWS,
    max_threshold: int = 10,
) -> DataFrame:
    """Compute alert precision and recall at each integer threshold, using each trailing window as the baseline.

    A *case* is a plausible tick that has a verdict and a baseline with non-zero variance.
    """
    plausible_ticks = filter_plausible_ticks(ticks)
    pane = bucket_number("event_time", windows.slide).alias("pane")
    reviewed_ticks = materialise(
        plausible_ticks.join(verdicts, "tick_id").select(
            "symbol", pane, "price", "verdict"
        ),
        "reviewed-ticks",
    )
    selected_panes = reviewed_ticks.select(
        "symbol", "pane", F.lit(True).alias("wanted")
    ).distinct()
    pane_moments = compute_pane_moments(
        plausible_ticks, windows.slide, F.lit(False).alias("wanted")
    )
    panes = pane_moments.unionByName(selected_panes, allowMissingColumns=True)
    cases = unpivot_labels(
        reviewed_ticks.join(
            aggregate_selected_windows(panes, windows.behind), ["pane", "symbol"]
        ),
        windows.labels,
    )

    abs_score = round_for_threshold(
        F.abs(zscore_from_moments(F.col("price"), F.col("moments")))
    )
    threshold_reached = F.floor(F.least(abs_score, F.lit(max_threshold))).alias(
        "reached"
    )
    case_counts = (
        cases.filter(has_variance(F.col("moments"), 2))
        .groupBy("window_label", "verdict", threshold_reached)
        .count()
    )
    all_labels = ticks.sparkSession.range(1).select(
        F.explode(F.lit(list(windows.labels))).alias("window_label")
    )

    def count_cases(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    is_bad = F.col("verdict")
    is_alert = F.col("reached") >= F.col("threshold")
    count_conditions = {
        "n_cases": F.lit(True),
        "n_bad": is_bad,
        "n_alarms": is_alert,
        "n_caught": is_bad & is_alert,
    }
    return (
        case_counts.unionByName(all_labels, allowMissingColumns=True)
        .withColumn("threshold", F.explode(F.sequence(F.lit(1), F.lit(max_threshold))))
        .groupBy("window_label", "threshold")
        .agg(
            *[
                count_cases(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
        .withColumn("alarm_precision", F.try_divide("n_caught", "n_alarms"))
        .withColumn("alarm_recall", F.try_divide("n_caught", "n_bad"))
    )
