"""Registry of built-in warehouse queries. A query takes ``(spark, data_dir)`` and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = "analytics estimates incremental matching models plans quality star streaming trace".split()


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    queries = {}
    for module in (
        import_module(f"freehold.{package}.queries") for package in _PACKAGES
    ):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries
