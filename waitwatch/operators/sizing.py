"""Bound the number of rows per task, so that larger inputs increase the task count rather than the task size.

Spark sizes tasks by compressed bytes. Labels are so repetitive that a row taking ten bytes in Parquet, and little more
in a sorted shuffle, takes hundreds in memory. Steps that sort or group the full history are therefore sized by row count.
"""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from waitwatch.session import changed_settings
from waitwatch.storage import pin

ROWS_PER_TASK = 500_000
_SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}


def fractional_task_count(count: int) -> float:
    """Return the unrounded number of tasks needed for ``count`` rows."""
    return count / ROWS_PER_TASK


def num_tasks_for_count(spark: SparkSession, count: int) -> int:
    """Return the number of tasks for ``count`` rows, rounded up to a multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(1, math.ceil(fractional_task_count(count) / num_cores))


def num_tasks_for_df(df: DataFrame) -> int:
    """Return the number of tasks for ``df``. Triggers a count, which is cheap on a direct Parquet scan."""
    return num_tasks_for_count(df.sparkSession, df.count())


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that makes file splits small enough for a task to sort without spilling."""
    return changed_settings(spark, _SMALL_SPLIT_CONF)


def with_bounded_scan(df: DataFrame, tasks: int) -> DataFrame:
    """Bound the memory use of scan tasks for ``df``, whose file input is shuffled into ``tasks`` partitions.

    Up to the bypass merge threshold, Spark streams shuffle rows to disk. Above it, each scan task first buffers its
    entire split. The split size is only read at execution time, so in that case ``df`` is materialized eagerly.
    """
    spark = df.sparkSession
    if tasks <= int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")):
        return df
    with use_small_splits(spark):
        return pin(df)
