"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

The directory contains an upload log (see ``metamart.sources.uploads``) and, for a few queries, ``search_phrases``,
``compiled_files`` or ``key_profiles``. Queries that need only the current documents also accept a directory of raw
tables. Queries that write data take an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``.

Where a query can be expressed in SQL, ``sql/<query>.sql`` provides a DuckDB equivalent as an independent check.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame

_SHARED_SQL_NAME = "_shared"


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def list_queries_with_sql() -> list[str]:
    """Return the sorted names of the queries that have a SQL equivalent."""
    names = (
        entry.name.removesuffix(".sql") for entry in (files(__name__) / "sql").iterdir()
    )
    return sorted(name for name in names if name != _SHARED_SQL_NAME)


def get_equivalent_sql(query_name: str) -> str:
    """Return the query as a single DuckDB statement that expects the input tables as views of the same names."""
    shared_sql, query_sql = (
        (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
        for name in (_SHARED_SQL_NAME, query_name)
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
