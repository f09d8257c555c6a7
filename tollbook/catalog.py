"""Discovery of named queries: the public functions in each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("plans", "streaming", "reports", "fraud", "models", "operators")


def discover_queries() -> dict[str, Query]:
    """Return all queries by name. Each maps a SparkSession and a data directory to a DataFrame."""
    modules = [
        import_module(f"tollbook.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
