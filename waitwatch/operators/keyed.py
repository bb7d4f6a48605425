"""Key-based deduplication, ranking, anti-joins and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Column | str = "seq"
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key. Null keys form their own group.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), order_by).alias("_latest")
    )
    return latest_df.select(
        *(name if name in key_cols else f"_latest.{name}" for name in df.columns)
    )


def top_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows for each key, with a 1-based row number in ``rank_col``.

    Spark pushes a small rank limit below the shuffle, so a hot key shuffles at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def anti_join(
    left_df: DataFrame, right_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` whose key has no match in ``right_df``."""
    return left_df.join(right_df.select(*key_cols), list(key_cols), "left_anti")


def union_by_name(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union DataFrames with different schemas, matching columns and nested fields by name."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    key_cols: Sequence[str],
    displaced: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``updates_df``, which has one row per key, into ``target_df``. Matching rows are replaced in full.

    ``displaced`` is an optional superset of the update keys. All target rows with those keys are removed.
    """
    return union_by_name(
        anti_join(target_df, updates_df if displaced is None else displaced, key_cols),
        updates_df,
    )
