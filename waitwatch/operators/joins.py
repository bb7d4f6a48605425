"""Skew-tolerant joins that spread a hot key over many tasks.

None of them forces a broadcast. Spark broadcasts a side only when its size is below the session's broadcast
threshold, and shuffles both sides otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_SALT = 64
# Measured as Parquet size. The same rows take tens of times more space in a hash table.
MAX_HASH_BYTES_PER_PARTITION = 2 << 20


def hint_hash_join_if_small(lookup_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, which avoids sorting the other side, if each partition's hash table safely fits in memory.

    Hash tables cannot spill, so a larger input falls back to Spark's sort-merge join. Size is that of the input files.
    """
    size_bytes = int(
        str(lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_partitions = int(
        lookup_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        lookup_df.hint("shuffle_hash")
        if size_bytes <= num_partitions * MAX_HASH_BYTES_PER_PARTITION
        else lookup_df
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup_df`` that has one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from a shuffle
    and no later step relies on the join's partitioning. That fails whenever an aggregation on the same key
    comes before or after the join, which is typical for a lookup. Adding the key's hash to the join keys
    gives the join its own shuffles, so skew handling always applies.
    """
    key_hash = xxhash64(*key_cols)
    joined = df.withColumn("_digest", key_hash).join(
        lookup_df.withColumn("_digest", key_hash), ["_digest", *key_cols], how
    )
    return joined.drop("_digest")


def fan_out_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key_cols: Sequence[str],
    row_id_col: str,
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Perform a salted many-to-many inner or left join of ``left_df`` and ``right_df``.

    Here the skew is in the output, which AQE cannot detect. Each key therefore gets enough salts to put about
    ``ROWS_PER_SALT`` left rows on each, and its right rows are replicated across all of them. Cold keys get
    a single salt, and the replicated rows remain a small fraction of the pairs compared.
    """
    salt_counts = left_df.groupBy(*key_cols).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("_salts")
    )
    salted_left = lookup_join(left_df, salt_counts, key_cols, "left").withColumn(
        "_salt", pmod(xxhash64(row_id_col), "_salts")
    )
    replicated_right = lookup_join(right_df, salt_counts, key_cols).withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    right_aliases = {name: f"_partner{name}" for name in (*key_cols, "_salt")}
    join_conditions = [
        col(name) == col(right_name) for name, right_name in right_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    # Without the hint, a small side would be broadcast and the salted rows would never be spread across partitions.
    joined = salted_left.hint("merge").join(
        replicated_right.withColumnsRenamed(right_aliases), join_conditions, how
    )
    return joined.drop("_salts", "_salt", *right_aliases.values())
