"""Find the first subsequent row that reaches a threshold, for many starting positions and without a sequential scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, length, lit, sequence, when

from waitwatch.operators.joins import lookup_join
from waitwatch.operators.ordered import with_running_aggregates
from waitwatch.storage import stage


def find_first_at_least(
    points_df: DataFrame, probes_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """For each probe, find the minimum ``number`` among points with a greater ``place`` and at least its ``value``.

    Both inputs have exactly ``key_cols``, an integer ``place``, a ``value`` and a ``number``. The result has the key
    and ``number`` of each probe that matches a point with the same key, and that point's number in ``found``.

    In a binary tree over ``place``, the positions after a probe are covered by at most one right sibling per level.
    Each row is replicated once per level, O(log n) times, and a running maximum ordered by descending value then
    resolves all probes.
    """
    is_point = col("is_probe") == 0
    combined_df = points_df.withColumn("is_probe", lit(0)).unionByName(
        probes_df.withColumn("is_probe", lit(1))
    )
    bounds_df = combined_df.groupBy(*key_cols).agg(
        *(
            F.min(when(~is_point, col(name))).alias(f"least_{name}")
            for name in ("place", "value")
        ),
        *(
            F.max(when(is_point, col(name))).alias(f"most_{name}")
            for name in ("place", "value")
        ),
    )
    in_bounds = "place BETWEEN least_place AND most_place AND value BETWEEN least_value AND most_value"
    levels = explode(
        sequence(lit(0), length(F.bin(expr("most_place - least_place"))) - 1)
    )
    replicated_df = (
        lookup_join(combined_df, bounds_df, key_cols)
        .filter(in_bounds)
        .withColumn("level", levels)
    )
    siblings_df = replicated_df.filter(
        "getbit(place - least_place, level) != is_probe"
    ).selectExpr(
        *key_cols,
        "level",
        "shiftright(place - least_place, level + 1) AS parent",
        "-value AS fall",
        "is_probe",
        "number",
    )
    max_exprs = {"nearest": when(is_point, -col("number"))}
    running_max_df = with_running_aggregates(
        stage(siblings_df),
        [*key_cols, "level", "parent"],
        ["fall", "is_probe", "number"],
        maxima=max_exprs,
    )
    return (
        running_max_df.filter(~is_point)
        .groupBy(*key_cols, "number")
        .agg((-F.max("nearest")).alias("found"))
        .dropna()
    )
