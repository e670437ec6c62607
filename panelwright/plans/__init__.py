"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir`; call the underlying job
directly to choose the path. Queries that can be expressed in SQL have a matching `<QUERY>_SQL`
constant: a DuckDB reference implementation written for clarity rather than scale. The tests compare
the results of the two.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "assembly",
    "audits",
    "bucket",
    "evaluation",
    "labels",
    "models",
    "places",
    "stores",
    "streams",
)


def catalogue() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in _import_query_modules()
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _import_query_modules() -> list[ModuleType]:
    return [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in _QUERY_MODULES
    ]
