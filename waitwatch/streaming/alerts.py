"""Alerts for large changes in published wait times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lag, lit, struct, when

from waitwatch.operators.keyed import latest_per_key, union_by_name
from waitwatch.operators.sizing import num_tasks_for_count
from waitwatch.plans.points import series_window, readings, repartition_by_series_week
from waitwatch.schemas import (
    DATE,
    LABELS_SCHEMA,
    DOUBLE,
    OBSERVATIONS_SCHEMA,
    SERIES_KEY,
    STRING,
    build_schema,
)
from waitwatch.sources.datasets import stream_parquet
from waitwatch.sources.stores import hash_partitioning
from waitwatch.sources.table import Table
from waitwatch.storage import interim_tables
from waitwatch.streaming.batches import process_available_batches

ALERT_CHANGE_RATIO = 0.25

_SERIES_DAY_KEY = [*SERIES_KEY, "rundate"]
_POINTS_SCHEMA = build_schema(LABELS_SCHEMA, rundate=DATE, time_val=DOUBLE, id=STRING)
_ALERTS_SCHEMA = build_schema(
    LABELS_SCHEMA,
    rundate=DATE,
    time_val=DOUBLE,
    previous_date=DATE,
    previous_val=DOUBLE,
    direction=STRING,
)


def steps(readings_df: DataFrame, points_df: DataFrame) -> DataFrame:
    """Return the points that ``readings_df`` inserts or updates, flagged ``is_new``, and the next point after each.

    Each row includes the previous point and, if it triggers an alert, a ``direction``. No other alerts are affected.
    """
    existing_df = points_df.join(
        readings_df.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi"
    )
    candidates_df = union_by_name(
        readings_df.select(*_POINTS_SCHEMA.names, lit(True).alias("is_new")),
        existing_df,
    )
    num_tasks = num_tasks_for_count(
        readings_df.sparkSession, readings_df.count() + points_df.count()
    )
    latest_df = latest_per_key(
        repartition_by_series_week(candidates_df, num_tasks),
        [*_SERIES_DAY_KEY, "week"],
        struct("id", col("is_new").isNull()),
    )
    value = col("time_val")
    previous = col("previous_val")
    window = series_window()
    lag_cols = {
        "previous_date": "rundate",
        "previous_val": "time_val",
        "follows_new": "is_new",
    }
    lagged_df = (
        latest_df.drop("week")
        .repartition(num_tasks, *SERIES_KEY)
        .withColumns(
            {name: lag(column).over(window) for name, column in lag_cols.items()}
        )
    )
    direction = when(value > (1 + ALERT_CHANGE_RATIO) * previous, "up").when(
        value < (1 - ALERT_CHANGE_RATIO) * previous, "down"
    )
    return lagged_df.filter("is_new OR follows_new").withColumn("direction", direction)


def watch_changes(
    spark: SparkSession,
    observations_location: str,
    state_location: str,
    files_per_batch: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Incrementally update the ``<state_location>/alerts`` table and return its contents.

    The state holds one point per series and day, hash-partitioned by series into ``buckets``. A batch reads only the
    buckets of its own series, and appends to them unless a late row replaces a point or retracts an alert.
    """
    partitioning = hash_partitioning(
        spark, f"{state_location}/points", "series", SERIES_KEY, buckets
    )
    points_table = Table(
        spark,
        f"{state_location}/points",
        _POINTS_SCHEMA,
        partitioning,
        key=_SERIES_DAY_KEY[::-1],
        sort_by=_SERIES_DAY_KEY,
    )
    alerts_table = Table(
        spark,
        f"{state_location}/alerts",
        _ALERTS_SCHEMA,
        partitioning,
        key=_SERIES_DAY_KEY[::-1],
        sort_by=_SERIES_DAY_KEY,
    )
    points_table.ensure()

    def process_batch(batch_df: DataFrame) -> None:
        with interim_tables(spark) as materialize:
            recomputed_df = materialize(
                steps(batch_df, points_table.read_alongside(batch_df))
            )
            # Write alerts first: once a point is stored, a retry no longer treats it as new.
            alerts_table.upsert(
                recomputed_df.filter(col("direction").isNotNull()),
                displaced=recomputed_df,
                keep=materialize,
            )
            points_table.upsert(recomputed_df.filter("is_new"), keep=materialize)

    observations_df = stream_parquet(
        spark, observations_location, OBSERVATIONS_SCHEMA, files_per_batch
    )
    process_available_batches(readings(observations_df), state_location, process_batch)
    return alerts_table.read()
