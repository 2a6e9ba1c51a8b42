"""Registry of queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chartverse.queries import (
    catalog,
    charts,
    enrichment,
    requests,
    responses,
    songs,
    store,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover the public functions in the query modules that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in (
            charts,
            catalog,
            responses,
            enrichment,
            store,
            requests,
            songs,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__["return"] == DataFrame.__name__
        and not name.startswith("_")
    }
