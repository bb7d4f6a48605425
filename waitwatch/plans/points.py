"""Reduce observations to daily points: at most one valid processing time per series and day.

These points are the input to per-series analyses. The aggregation is partitioned by series and week, so it stays
distributed even if the data is skewed toward one series. Afterwards a series has at most one row per calendar
day, so a window or a collected list per series is safe.

Rows are repartitioned before aggregation. Most are the only row for their series and day, so map-side partial
aggregation would hold each task's entire input in memory without reducing it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, trunc, unix_date, when

from waitwatch.functions.durations import MONTHS
from waitwatch.functions.numbers import is_finite
from waitwatch.operators.sizing import num_tasks_for_df, with_bounded_scan
from waitwatch.schemas import SERIES_KEY


def readings(observations: DataFrame) -> DataFrame:
    """Return the observations that have a finite processing time in months."""
    is_valid = (col("time_units") == MONTHS) & is_finite("time_val")
    return observations.filter(is_valid).select(
        *SERIES_KEY, "rundate", "id", "time_val", "time_units"
    )


def repartition_by_series_week(df: DataFrame, num_partitions: int) -> DataFrame:
    """Add a ``week`` column and hash-partition by series and week."""
    return df.withColumn("week", trunc("rundate", "week")).repartition(
        num_partitions, *SERIES_KEY, "week"
    )


def aggregate_by_series_day(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by series and day, then repartition by series so that per-series operations need no further shuffle."""
    num_tasks = num_tasks_for_df(df)
    daily = (
        repartition_by_series_week(df, num_tasks)
        .groupBy(*SERIES_KEY, "rundate", "week")
        .agg(*aggregates)
    )
    return with_bounded_scan(daily.drop("week"), num_tasks).repartition(
        num_tasks, *SERIES_KEY
    )


def get_daily_points(observations: DataFrame) -> DataFrame:
    """Return the reading with the highest id for each series and day."""
    return aggregate_by_series_day(
        readings(observations), max_by("time_val", "id").alias("time_val")
    )


def latest_point_aggregate(condition: Column | None = None) -> Column:
    """Build an aggregate over ``readings`` that returns the latest point as a struct, optionally filtered."""
    reading = struct("rundate", "id", "time_val")
    return F.max(reading if condition is None else when(condition, reading))


def get_latest_points(observations: DataFrame, **periods: Column) -> DataFrame:
    """Return the latest point per series, or per series and period if named ``periods`` columns are given."""
    num_tasks = num_tasks_for_df(observations)
    partitioned = repartition_by_series_week(
        readings(observations), num_tasks
    ).withColumns(periods)
    latest = partitioned.groupBy(*SERIES_KEY, *periods).agg(
        latest_point_aggregate().alias("latest")
    )
    return with_bounded_scan(
        latest.select(*SERIES_KEY, *periods, "latest.rundate", "latest.time_val"),
        num_tasks,
    )


def max_run_date(observations: DataFrame) -> Column:
    """Return the maximum run date as a scalar subquery."""
    return observations.select(F.max("rundate")).scalar()


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by run date. Range frames count calendar days."""
    return Window.partitionBy(*SERIES_KEY).orderBy(unix_date("rundate"))
