"""Helpers for comparing a DataFrame with DuckDB results computed from the same files."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from waitwatch.queries import load_equivalent_sql
from waitwatch.sources.datasets import DATASET_SCHEMAS, dataset_location

TOLERANCE = 1e-9


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with one view per dataset in ``data_dir``."""
    connection = duckdb.connect()
    for name in DATASET_SCHEMAS:
        path = Path(dataset_location(data_dir, name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def points_by_series(data_dir: str) -> dict[tuple, dict[datetime.date, float]]:
    """Return the daily points of each series, ordered by date."""
    points = {}
    for *series_key, day, value in sorted(
        connect_duckdb(data_dir).sql(load_equivalent_sql("parts/points")).fetchall()
    ):
        points.setdefault(tuple(series_key), {})[day] = value
    return points


def _null_safe_sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    if isinstance(value, dict):
        return _null_safe_sort_key(list(value.values()))
    if isinstance(value, list | tuple):
        return (1, [_null_safe_sort_key(item) for item in value])
    return (1, value)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _values_equal(actual[key], expected[key]) for key in actual
        )
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            map(_values_equal, actual, expected)
        )
    return actual == expected


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows match, ignoring order and comparing doubles within ``TOLERANCE``."""
    for row, expected_row in zip(
        sorted(actual, key=_null_safe_sort_key),
        sorted(expected, key=_null_safe_sort_key),
    ):
        assert row == expected_row or _values_equal(
            row, expected_row
        ), f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB result. Return the row count."""
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    actual_schema = df.schema.simpleString()
    assert (
        actual_schema == expected_schema
    ), f"found {actual_schema}, expected {expected_schema}"
    assert_same_rows(
        [row.asDict(recursive=True) for row in df.collect()], expected.to_pylist()
    )
    return expected.num_rows
