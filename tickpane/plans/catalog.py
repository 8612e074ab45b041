"""Discovery of the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickpane.plans.feed_health import queries as feed_health
from tickpane.plans.ingestion import queries as ingestion
from tickpane.plans.market import queries as market
from tickpane.plans.scoring import queries as scoring
from tickpane.plans.statistics import queries as statistics
from tickpane.plans.store import queries as store
from tickpane.plans.topics import queries as topics

Query = Callable[..., DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each subpackage's ``queries`` module, keyed by name."""
    return {
        name: member
        for module in (
            ingestion,
            statistics,
            scoring,
            topics,
            store,
            feed_health,
            market,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
