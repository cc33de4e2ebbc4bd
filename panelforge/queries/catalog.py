"""Registry of all built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelforge.queries import (
    cleaning,
    features,
    ingestion,
    lags,
    models,
    panels,
    profiling,
    recency,
    serving,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    cleaning,
    ingestion,
    profiling,
    panels,
    lags,
    trends,
    recency,
    features,
    models,
    serving,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
