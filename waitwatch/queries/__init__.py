"""Predefined queries over a data directory (see ``sources.datasets.DATASET_SCHEMAS``).

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. The data
directory is never modified. A query that wraps a job performs a dry run on tables in a new workspace
and returns the resulting table contents.

Where a query can be expressed in SQL, ``sql/<name>.sql`` contains the DuckDB equivalent, and the tests
verify that the results match.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_equivalent_sql(name: str) -> str | None:
    """Load a query's SQL, or return None if it has none. ``$part`` placeholders expand to ``sql/parts/<part>.sql``."""
    sql_file = resources.files(__name__) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    template = Template(sql_file.read_text(encoding="utf-8"))
    subqueries = {
        part: "(\n" + load_equivalent_sql(f"parts/{part}") + ")"
        for part in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
