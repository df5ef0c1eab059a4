"""Expose each analysis as a function of ``(spark, data_dir)`` over the tables in ``nightlag.sources.tables``.

Queries that run a full job write their outputs to a new directory under ``spark.checkpoint.dir``; call
the job in ``nightlag.jobs`` to choose the output path. A ``<QUERY>_SQL`` constant next to a query holds
the equivalent DuckDB SQL. The library never runs that SQL; the tests compare the two results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = [
    "batches",
    "slow_trades",
    "diagnostics",
    "grid_files",
    "scheduler_files",
    "ingest",
    "runs",
    "lineage",
    "paths",
    "streams",
]


def build_catalog() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
