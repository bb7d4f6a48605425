"""Estimate an option's processing time from other series, including for options that never publish one.

On a log scale, a time is modeled as its category's level plus its office's effect. Every aggregate is
leave-one-out, so no estimate depends on its own series' values, and the difference between the estimate
and the known value is a true held-out error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    struct,
    try_divide,
    zeroifnull,
)

from waitwatch.operators.joins import lookup_join
from waitwatch.plans.points import get_latest_points
from waitwatch.schemas import CATEGORY_KEY, SERIES_KEY
from waitwatch.storage import pin

# Pseudo-counts: each mean is shrunk toward a fallback as if that value had been observed in this many series.
OFFICE_PRIOR = 2.0
CATEGORY_PRIOR = 0.2
FORM_PRIOR = 1.0
OVERALL_PRIOR = 0.001
# Clamping logarithms to this magnitude keeps the exponentiated double positive and finite.
_LOG_LIMIT = 700.0


def _sum_and_count(value_col: str) -> Column:
    return struct(
        zeroifnull(F.sum(value_col)).alias("sum"), count(value_col).alias("count")
    )


def _leave_one_out_mean(
    totals: Column, value_col: str, fallback: Column | float = 0.0, prior: float = 0.0
) -> Column:
    """Compute the mean from a group's ``totals``, excluding the current row's ``value_col``; null if nothing remains."""
    other_count = totals["count"] - col(value_col).isNotNull().cast("int")
    return try_divide(
        totals["sum"] - zeroifnull(value_col) + prior * fallback, other_count + prior
    )


def _with_group_totals(
    df: DataFrame,
    source_df: DataFrame,
    key_cols: list[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    return lookup_join(
        df,
        source_df.groupBy(*key_cols).agg(_sum_and_count(value_col).alias(output_col)),
        key_cols,
    )


def estimate_processing_times(options: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the latest point (``known_val``) and a positive ``estimate_val`` for each series key in the catalog."""
    catalog_keys = options.select(*SERIES_KEY, lit(True).alias("catalogued")).distinct()
    known_values = get_latest_points(observations).select(
        *SERIES_KEY, col("time_val").alias("known_val")
    )
    series = pin(
        known_values.join(catalog_keys, SERIES_KEY, "full").withColumn(
            "log_val", log("known_val")
        )
    )

    # Estimate an office's effect from how it compares with its peers in its other categories.
    with_excess = _with_group_totals(
        series, series, CATEGORY_KEY, "log_val", "peers"
    ).withColumn(
        "excess", col("log_val") - _leave_one_out_mean(col("peers"), "log_val")
    )
    office_effect = _leave_one_out_mean(col("office"), "excess", prior=OFFICE_PRIOR)
    adjusted = pin(
        _with_group_totals(with_excess, with_excess, ["office_key"], "excess", "office")
        .withColumns({"effect": office_effect, "level": col("log_val") - office_effect})
        .drop("peers", "office")
    )

    with_totals = _with_group_totals(
        adjusted, adjusted, CATEGORY_KEY, "level", "category"
    )
    with_totals = _with_group_totals(
        with_totals, series, ["form_key"], "log_val", "form"
    )
    overall_level = _leave_one_out_mean(col("overall"), "log_val", prior=OVERALL_PRIOR)
    form_level = _leave_one_out_mean(col("form"), "log_val", overall_level, FORM_PRIOR)
    category_level = _leave_one_out_mean(
        col("category"), "level", form_level, CATEGORY_PRIOR
    )
    estimate = exp(
        greatest(
            lit(-_LOG_LIMIT), least(lit(_LOG_LIMIT), category_level + col("effect"))
        )
    )
    return (
        with_totals.filter("catalogued")
        .withColumn("overall", series.select(_sum_and_count("log_val")).scalar())
        .select(*SERIES_KEY, "known_val", estimate.alias("estimate_val"))
    )
