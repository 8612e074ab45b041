"""Queries on prices, returns and volatility, as context for the scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickpane import schemas
from tickpane.operators import comovement, current, models, price_paths, signals
from tickpane.plans.replay import DEFAULT_CUTOFF, ReplayWorkspace
from tickpane.sources.feed import Feed
from tickpane.streaming.current_tables import start_latest_prices, start_price_bars


def latest_price_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into a table of latest prices, and flag stale feeds."""
    replay = ReplayWorkspace(spark, "latest-prices")
    start_latest_prices(Feed(spark, data_dir).ticks.stream(), replay.output, replay.run)
    return current.flag_stale_feeds(replay.result(schemas.LATEST_PRICES_SCHEMA))


def price_bars_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into a table of one-minute OHLC bars."""
    replay = ReplayWorkspace(spark, "price-bars")
    start_price_bars(Feed(spark, data_dir).ticks.stream(), replay.output, replay.run)
    return replay.result(schemas.PRICE_BARS_SCHEMA).drop("opened", "closed")


def price_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill prices onto the 10-second grid, so that every window start has a price to score."""
    return signals.forward_fill_grid(Feed(spark, data_dir).ticks.read())


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a symbol's 1-minute moving average crosses its 15-minute moving average."""
    return signals.detect_mean_crossovers(Feed(spark, data_dir).ticks.read())


def score_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute forward returns after high or low trailing scores, to measure mean reversion or momentum."""
    return signals.compute_forward_returns(Feed(spark, data_dir).ticks.read())


def price_pattern_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each 15-minute price path to its nearest neighbour in the preceding day."""
    return price_paths.compute_pattern_novelty(Feed(spark, data_dir).ticks.read())


def symbol_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of symbols with correlated price moves, so that their anomalies can be treated as one event."""
    return comovement.correlated_pairs(Feed(spark, data_dir).ticks.read())


def comoving_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of correlated symbols, for grouping alerts."""
    return comovement.comoving_groups(Feed(spark, data_dir).ticks.read())


def volatility_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a model of the next five minutes' volatility on data before ``cutoff``, and forecast the periods after it."""
    return models.forecast_volatility(Feed(spark, data_dir).ticks.read(), cutoff)


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each symbol's five-minute periods into three regimes by relative standard deviation and tick activity."""
    return models.cluster_volatility_regimes(Feed(spark, data_dir).ticks.read())
