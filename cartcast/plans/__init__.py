"""Named queries over a directory of input tables: each maps `(spark, data_dir)` to a DataFrame.

Queries that run a job write its output to a new directory under `spark.checkpoint.dir`. To set the
output path, call the job in `cartcast.jobs` or `cartcast.streaming`, or use the command line.

Each module has a companion `<module>_sql.py` with equivalent DuckDB reference queries, written for
clarity rather than speed. The tests compare the two.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "inputs",
    "features",
    "models",
    "snapshots",
    "monitoring",
    "serving",
    "service",
)


def named_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in _QUERY_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_statements() -> dict[str, str]:
    """Return the available DuckDB statements by query name. They read views named after the input tables."""
    statements = {}
    for name, query in named_queries().items():
        module = importlib.import_module(f"{query.__module__}_sql")
        if hasattr(module, name.upper()):
            statements[name] = getattr(module, name.upper())
    return statements
