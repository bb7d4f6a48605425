"""Register and query stored collections with Spark SQL."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from waitwatch.operators.ordered import with_row_numbers
from waitwatch.sources.table import Table
from waitwatch.storage import pin

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QueryResult:
    rows: DataFrame
    found: int


@dataclass(frozen=True)
class RegistrationResult:
    """Whether the database and the table were created (True) or already existed (False)."""

    database_created: bool
    table_created: bool


def run_sql(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    collections: Mapping[str, DataFrame] | None = None,
    number_by: Sequence[str] = (),
) -> QueryResult:
    """Run ``statement`` once, with ``collections`` as temporary views, and return its rows and row count.

    ``parameters`` are bound to ``:name`` markers as literals, which prevents SQL injection.
    If ``number_by`` is given, rows are sorted by those columns and numbered in ``row_position``. Unlike a
    global ``row_number`` in the statement, this does not move all rows to a single partition.
    """
    for name, df in (collections or {}).items():
        df.createOrReplaceTempView(name)
    df = spark.sql(statement, args=dict(parameters or {}))
    df = with_row_numbers(df, number_by, "row_position") if number_by else pin(df)
    result = QueryResult(df, df.count())
    log.info("the statement found %d rows", result.found)
    return result


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_registered(
    table: Table, database: str, name: str, database_location: str | None = None
) -> RegistrationResult:
    """Register ``table`` in the catalog as ``database.name``, creating either if missing. No rows are modified.

    Spark's catalog tracks partitions separately, so call this again after jobs add new partitions.
    """
    spark = table.spark
    qualified_name = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
    result = RegistrationResult(
        not spark.catalog.databaseExists(_quote_identifier(database)),
        not spark.catalog.tableExists(qualified_name),
    )
    table.ensure()
    location_clause = "LOCATION :location" if database_location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {location_clause}",
        args={"location": database_location},
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({table.stored_schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({table.partitioning.name}) LOCATION :location",
        args={"location": table.location},
    )
    if table.partitions():
        spark.catalog.recoverPartitions(qualified_name)
    log.info("set up %s: %s", qualified_name, result)
    return result
