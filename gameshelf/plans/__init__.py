"""Registry of named queries. Each takes a SparkSession and the directory that contains the catalog tables.

Each ``*_sql`` module holds the DuckDB reference SQL for the matching query module. The tests compare their results.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "reports",
    "cleaning",
    "features",
    "models",
    "market",
    "estimates",
    "updates",
    "streams",
)


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in topic order."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    sig = signature(function)
    return (
        list(sig.parameters) == ["spark", "data_dir"]
        and sig.return_annotation is DataFrame
    )
