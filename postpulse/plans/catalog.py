"""Catalog of named queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postpulse.plans import (
    analyzer,
    dashboard,
    ingest,
    learned,
    live,
    networks,
    storage,
    text,
    topics,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            text,
            analyzer,
            dashboard,
            storage,
            trends,
            topics,
            networks,
            live,
            learned,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
