"""Predefined jobs and reports for the film catalog, each a function taking ``(spark, data_dir)``.

``data_dir`` holds the input datasets and is never modified. Queries that write data use a fresh
warehouse in the shared folder. Where a query can be expressed in SQL, ``sql/<query>.sql`` is its DuckDB equivalent.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakedock.queries import (
    arrivals,
    discovery,
    files,
    loads,
    merges,
    registry,
    routing,
    tables,
)


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            arrivals,
            registry,
            routing,
            files,
            loads,
            merges,
            tables,
            discovery,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
