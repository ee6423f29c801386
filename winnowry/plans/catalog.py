"""Discovery of named queries and their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from winnowry.plans import (
    audio,
    grids,
    matrices,
    pictures,
    puzzles,
    series,
    streams,
    surveys,
    text,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    text,
    surveys,
    series,
    matrices,
    grids,
    audio,
    puzzles,
    pictures,
    streams,
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
