"""Compute row numbers and running aggregates without moving a whole table or key into a single partition.

Both operators range-partition the rows into partitions of similar size, process each partition
independently, and then add the contribution of the preceding partitions. Range boundaries are sampled,
so the partitions are materialized before they are read twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    get,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from waitwatch.storage import pin

# `monotonically_increasing_id` stores the row index in the lower 33 bits and the partition id in the upper bits.
_POSITION_BITS = 33


def partition_row_number() -> Column:
    """Return the 1-based row number within the current partition."""
    return monotonically_increasing_id() % (1 << _POSITION_BITS) + 1


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Sort ``df`` and add consecutive row numbers starting at ``first``. ``order_by`` should have no ties."""
    sorted_df = df.orderBy(*order_by)
    partitioned_df = pin(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_sizes = dict(partitioned_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=first,
    )
    offset = get(from_json(lit(str(list(offsets))), "array<bigint>"), "_slice")
    row_index = col("_id").bitwiseAND((1 << _POSITION_BITS) - 1)
    return partitioned_df.withColumn(output_col, offset + row_index).drop(
        "_slice", "_id"
    )


def with_running_aggregates(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over the preceding rows of each key, excluding the current row.

    Null keys form their own group. Null values are ignored; with no values, a sum is 0 and a maximum is null.
    """
    sums, maxima = dict(sums or {}), dict(maxima or {})
    aggregates = {name: F.sum(name) for name in sums} | {
        name: F.max(name) for name in maxima
    }
    repartitioned_df = df.withColumns(sums | maxima).repartitionByRange(
        *key_cols, *order_by
    )
    partitioned_df = pin(repartitioned_df.withColumn("_slice", spark_partition_id()))
    join_key = struct(*key_cols, "_slice").alias("_part")

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {name: aggregate.over(frame) for name, aggregate in aggregates.items()}

    cross_partition_window = Window.partitionBy(*key_cols).orderBy("_slice")
    carryover_df = (
        partitioned_df.groupBy(*key_cols, "_slice")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumns(
            aggregate_preceding(cross_partition_window)
            | {"_continues": lag("_slice").over(cross_partition_window).isNotNull()}
        )
        .filter("_continues")
        .select(join_key, struct(*aggregates).alias("_carried"))
    )
    local_df = partitioned_df.withColumns(
        aggregate_preceding(Window.partitionBy(*key_cols, "_slice").orderBy(*order_by))
    ).select("*", join_key)
    totals = {name: zeroifnull(name) + zeroifnull(f"_carried.{name}") for name in sums}
    totals |= {name: greatest(name, f"_carried.{name}") for name in maxima}
    # Only a partition's first key can start in an earlier one, so `carryover_df` has at most one row per partition.
    return (
        local_df.join(broadcast(carryover_df), "_part", "left")
        .withColumns(totals)
        .drop("_part", "_slice", "_carried")
    )
