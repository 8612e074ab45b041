"""Learning from analysts' verdicts which prices are faulty.

A misprint stands apart from the prices before *and* after it, whereas a real jump agrees with one
side. The model's inputs measure that, both outright and against how much the symbol was moving.
"""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickpane.functions.times import bucket_number
from tickpane.operators.returns import MINUTES_PER_DAY
from tickpane.operators.skew import TimeBlocks
from tickpane.operators.ticks import filter_plausible_ticks
from tickpane.sources.scratch import materialise
from tickpane.windows import HOUR, MINUTE

# A minute's neighbours are the nearest minutes with ticks on either side, up to an hour away.
_NEIGHBOURS = 3
_CONTEXT_MINUTES = HOUR // MINUTE
# As log price changes: an everyday move, and the least movement assumed even for a frozen price.
_DEFAULT_MOVE = 1e-3
_MIN_MOVE = 2e-5
_MINUTE_KEY = ["minute", "symbol"]


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """``tick_id`` and ``verdict``: whether the last review that came to a decision called the tick faulty."""
    decided = reviews.filter(F.isnotnull("is_bad"))
    return decided.groupBy("tick_id").agg(
        F.max_by("is_bad", "review_id").alias("verdict")
    )


def predict_bad_ticks(
    ticks: DataFrame, reviews: DataFrame, train_before: datetime
) -> DataFrame:
    """Give every plausible tick its latest ``verdict``, if any, and a ``bad_probability``.

    The logistic model learns only from verdicts on ticks before ``train_before``. If these lack
    either class, every probability is 0.5.
    """
    minute = bucket_number("event_time", MINUTE).alias("minute")
    level = F.log("price").alias("level")
    ticks = filter_plausible_ticks(ticks).select(
        "tick_id", "symbol", "event_time", minute, level
    )
    verdicts = materialise(get_latest_verdicts(reviews), "verdicts")
    surroundings = materialise(_compute_price_context(ticks), "tick-surroundings")

    examples = (
        ticks.filter(F.col("event_time") < F.lit(train_before))
        .join(verdicts, "tick_id")
        .join(surroundings, _MINUTE_KEY)
        .select(
            F.array(*_build_features()).alias("inputs"),
            F.col("verdict").cast("double").alias("label"),
        )
    )
    return (
        ticks.join(surroundings, _MINUTE_KEY)
        .withColumn(
            "bad_probability",
            _fit_logistic_model(materialise(examples, "reviewed-ticks")),
        )
        .join(verdicts, "tick_id", "left")
        .select("tick_id", "symbol", "event_time", "verdict", "bad_probability")
    )


def _compute_price_context(ticks: DataFrame) -> DataFrame:
    """Per minute: the typical log price ``before``, ``after`` and ``around`` it, and the ``usual_move`` there."""
    n, total = F.count("*"), F.sum("level")
    trimmed_mean = F.when(
        n > 2, (total - F.min("level") - F.max("level")) / (n - 2)
    ).otherwise(total / n)
    minutes = ticks.groupBy(*_MINUTE_KEY).agg(trimmed_mean.alias("level"))

    days = TimeBlocks(
        "minute",
        MINUTES_PER_DAY,
        look_back=_CONTEXT_MINUTES,
        look_ahead=_CONTEXT_MINUTES,
    )

    def neighbour(distance: int) -> Column:
        within_reach = (
            F.abs(F.lead("minute", distance).over(days.in_order) - F.col("minute"))
            <= _CONTEXT_MINUTES
        )
        return F.when(within_reach, F.lead("level", distance).over(days.in_order))

    distances = range(-_NEIGHBOURS, _NEIGHBOURS + 1)
    nearby = days.with_columns(minutes, {"levels": F.array(*map(neighbour, distances))})
    levels = [F.col("levels")[place] for place in range(len(distances))]
    return nearby.select(
        *_MINUTE_KEY,
        _lower_median(levels[:_NEIGHBOURS]).alias("before"),
        _lower_median(levels[-_NEIGHBOURS:]).alias("after"),
        _lower_median(levels).alias("around"),
        _lower_median(
            [F.abs(later - earlier) for earlier, later in pairwise(levels)]
        ).alias("usual_move"),
    )


def _lower_median(values: list[Column]) -> Column:
    """The lower median of the non-null ``values``."""
    n_known = sum(value.isNotNull().cast("int") for value in values)
    return F.get(F.sort_array(F.array(*values), asc=False), F.shiftright(n_known, 1))


def _build_features() -> list[Column]:
    from_middle, from_before, from_after = (
        F.abs(F.col("level") - F.col(at)) for at in ("around", "before", "after")
    )
    from_nearer_side = F.coalesce(F.least(from_before, from_after), from_middle)
    scales = [
        F.lit(_DEFAULT_MOVE),
        F.coalesce("usual_move", F.lit(_DEFAULT_MOVE)) + _MIN_MOVE,
    ]
    return [
        F.log1p(distance / scale)
        for distance in (from_middle, from_nearer_side)
        for scale in scales
    ]


def _fit_logistic_model(examples: DataFrame) -> Column:
    """The fitted probability as a column expression, so that rating stays in generated code."""
    if examples.select("label").distinct().count() < 2:
        return F.lit(0.5)
    model = LogisticRegression(regParam=0.01).fit(
        examples.withColumn("features", array_to_vector(F.col("inputs")))
    )
    log_odds = (
        sum(
            value * float(weight)
            for value, weight in zip(_build_features(), model.coefficients)
        )
        + model.intercept
    )
    return 1 / (1 + F.exp(-log_odds))
