"""Tests for durations, timestamp functions, number parsing and moment aggregation."""

from __future__ import annotations

import math
import statistics
from datetime import date, datetime, timezone

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import BASE_TIME, timestamp_at
from tickpane.functions import times
from tickpane.functions.moment_arrays import (
    merge_ranges,
    merge_runs,
    find_run_starts,
    single_prices,
)
from tickpane.functions.numbers import is_finite, parse_number
from tickpane.windows import (
    SECOND,
    STANDARD_WINDOWS,
    TICK_INTERVAL,
    Windows,
    format_duration,
    parse_duration,
)


def evaluate(spark, column_fn, inputs, sql_type):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {sql_type}")
    return df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist()


def test_each_tick_belongs_to_669_standard_windows():
    assert sum(STANDARD_WINDOWS.spans.values()) == 669


def test_labels_are_sorted_by_window_duration():
    assert Windows(("1h", "15m", "30s")).labels == ("30s", "15m", "1h")


@pytest.mark.parametrize("labels", [(), ("1m", "1m"), ("45s",), ("0s",), ("1M",)])
def test_windows_must_be_distinct_multiples_of_the_slide(labels):
    with pytest.raises(ValueError):
        Windows(labels, 10 * SECOND)


@pytest.mark.parametrize("text", ["100ms", "90s", "5m", "36h", "1d"])
def test_duration_string_round_trip(text):
    assert format_duration(parse_duration(text)) == text


def test_timestamps_are_floored_and_formatted_in_utc(spark):
    cases = {
        timestamp_at(0.099): "2025-03-01T00:00:00.000Z",
        timestamp_at(9.999999): "2025-03-01T00:00:09.900Z",
        datetime(
            1969, 12, 31, 23, 59, 59, 950_000, timezone.utc
        ): "1969-12-31T23:59:59.900Z",
        # This wall-clock time falls in a DST gap in the session time zone.
        datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc): "2025-03-09T02:30:00.000Z",
        None: None,
    }
    formatted = evaluate(
        spark,
        lambda ts: times.format_iso_timestamp(times.floor_time(ts, TICK_INTERVAL)),
        cases,
        "TIMESTAMP",
    )
    assert formatted == list(cases.values())


def test_utc_date_ignores_session_time_zone(spark):
    dates = evaluate(
        spark, times.utc_date, [timestamp_at(-0.000001), BASE_TIME], "TIMESTAMP"
    )
    assert dates == [date(2025, 2, 28), date(2025, 3, 1)]


def test_parse_iso_defaults_to_utc_without_offset(spark):
    cases = {
        "2025-03-01T00:00:00.250Z": timestamp_at(0.25),
        "2025-03-01T07:00:00+07:00": BASE_TIME,
        "2025-02-28T18:30:00-0530": BASE_TIME,
        "2025-03-01T00:00:10": timestamp_at(10),
        "2025-03-01T00:01": timestamp_at(60),
        "2025-03-01": BASE_TIME,
        **dict.fromkeys(
            ["pending", "", "2025", "12:00:00", "2025-02-30T00:00:00Z", None]
        ),
    }
    assert evaluate(spark, times.parse_iso, cases, "STRING") == list(cases.values())


def test_parse_number_accepts_only_standard_formats(spark):
    cases = {" 2.5 ": 2.5, "+1e3": 1000.0, "-.5": -0.5, "-Infinity": -math.inf}
    cases |= dict.fromkeys(["", "12,50", "1.5f", "0x1p3", "n/a", "1 2"])
    assert evaluate(spark, parse_number, cases, "STRING") == list(cases.values())


def test_nan_and_infinities_are_not_finite(spark):
    numbers = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, is_finite, numbers, "DOUBLE") == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-20, 20), st.integers(0, 3)), min_size=1, max_size=60
    ),
    st.sampled_from([0.001, 90_000.0]),
    st.integers(1, 30),
)
def test_merged_panes_match_exact_statistics(ticks, base_price, span):
    panes, cents = np.array(sorted(ticks)).T
    prices = base_price + cents / 100
    run_starts = find_run_starts(panes)
    window_starts = np.arange(-50, 22)
    window_moments = merge_ranges(
        panes[run_starts],
        merge_runs(single_prices(prices), run_starts),
        window_starts,
        window_starts + span,
    )
    for start, (n, mean, m2) in zip(window_starts, window_moments.T):
        window_prices = prices[(panes >= start) & (panes < start + span)].tolist()
        assert n == len(window_prices)
        if window_prices:
            assert mean == pytest.approx(statistics.mean(window_prices), rel=1e-12)
            assert m2 == pytest.approx(
                statistics.pvariance(window_prices) * n, rel=1e-7, abs=0
            )


@pytest.mark.parametrize(
    "prices, mean",
    [
        ([1, math.inf, 2], math.inf),
        ([math.inf, math.inf], math.inf),
        ([math.inf, -math.inf], math.nan),
    ],
)
def test_infinite_prices_propagate_to_mean_and_give_nan_variance(prices, mean):
    moments = single_prices(np.array(prices, dtype=float))
    starts = np.array([0])
    for merged in (
        merge_runs(moments, starts),
        merge_ranges(np.arange(len(prices)), moments, starts, starts + 9),
    ):
        np.testing.assert_array_equal(merged.ravel(), [len(prices), mean, math.nan])
