"""Cross-series aggregations: rollups, rankings and distributions."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    datediff,
    explode,
    get,
    grouping_id,
    lit,
    struct,
    when,
)

from waitwatch.functions.dates import month_start
from waitwatch.operators.joins import lookup_join
from waitwatch.operators.keyed import top_per_key
from waitwatch.operators.ordered import with_running_aggregates
from waitwatch.plans.points import (
    max_run_date,
    latest_point_aggregate,
    get_latest_points,
    readings,
)
from waitwatch.schemas import CATEGORY_KEY, SERIES_KEY
from waitwatch.storage import pin

FRESH_DAYS = 7


def monthly_rollup(points_df: DataFrame) -> DataFrame:
    """Compute the monthly count, mean, min and max of points per series, per category, per form and overall.

    Points are pre-aggregated by series and month, so they are not replicated for each grouping set.
    """
    series_monthly_df = points_df.groupBy(
        month_start("rundate").alias("month_start"), *SERIES_KEY
    ).agg(
        F.count("*").alias("points"),
        F.sum("time_val").alias("total"),
        F.min("time_val").alias("min_val"),
        F.max("time_val").alias("max_val"),
    )
    grouping_sets = [
        ["month_start", *SERIES_KEY[:depth]] for depth in range(len(SERIES_KEY) + 1)
    ]
    level = get(lit(["series", "category", "form", "all"]), bit_count(grouping_id()))
    rollup_df = series_monthly_df.groupingSets(
        grouping_sets, "month_start", *SERIES_KEY
    ).agg(
        level.alias("level"),
        F.sum("points").alias("points"),
        (F.sum("total") / F.sum("points")).alias("mean_val"),
        F.min("min_val").alias("min_val"),
        F.max("max_val").alias("max_val"),
    )
    return rollup_df.select(
        "level", "month_start", *SERIES_KEY, "points", "mean_val", "min_val", "max_val"
    )


def office_ranking(
    observations_df: DataFrame, fresh_days: int = FRESH_DAYS
) -> DataFrame:
    """Rank each category's offices by current processing time, and add the category's fastest and median times.

    Ranks and medians are derived from a cumulative count over each category's distinct times, so no task
    has to hold all the offices of a category.
    """
    age_days = datediff(max_run_date(observations_df), "rundate")
    current_df = pin(
        get_latest_points(observations_df)
        .filter(age_days <= fresh_days)
        .drop("rundate")
    )
    histogram_df = current_df.groupBy(*CATEGORY_KEY, "time_val").agg(
        F.count("*").alias("tied")
    )
    cumulative_df = with_running_aggregates(
        histogram_df, CATEGORY_KEY, ["time_val"], sums={"faster": col("tied")}
    )

    time_val = col("time_val")
    num_faster = col("faster")
    num_offices = col("offices")
    median_candidate = when(
        (2 * num_faster <= num_offices)
        & (2 * (num_faster + col("tied")) >= num_offices),
        time_val,
    )
    office_counts_df = current_df.groupBy(*CATEGORY_KEY).agg(
        F.count("*").alias("offices")
    )
    category_stats_df = (
        lookup_join(cumulative_df, office_counts_df, CATEGORY_KEY)
        .groupBy(*CATEGORY_KEY, "offices")
        .agg(
            F.min(time_val).alias("fastest_val"),
            (F.min(median_candidate) / 2 + F.max(median_candidate) / 2).alias(
                "median_val"
            ),
        )
    )
    ranked_df = lookup_join(current_df, cumulative_df, [*CATEGORY_KEY, "time_val"])
    return lookup_join(ranked_df, category_stats_df, CATEGORY_KEY).select(
        *SERIES_KEY,
        time_val,
        num_offices,
        (num_faster + 1).cast("int").alias("speed_rank"),
        "fastest_val",
        "median_val",
    )


def top_movers(
    observations_df: DataFrame,
    start_date: datetime.date,
    end_date: datetime.date,
    count: int = 20,
    fresh_days: int = FRESH_DAYS,
) -> DataFrame:
    """Return the top ``count`` series in each direction by change in processing time between two dates.

    A series' value as of a date is its latest point within a lookback window of ``fresh_days``.
    """
    in_start_window, in_end_window = (
        datediff(lit(day), "rundate").between(0, fresh_days)
        for day in (start_date, end_date)
    )
    in_date_range = col("rundate").between(
        min(start_date, end_date) - datetime.timedelta(fresh_days),
        max(start_date, end_date),
    )
    endpoints_df = (
        readings(observations_df)
        .filter(in_date_range & (in_start_window | in_end_window))
        .groupBy(*SERIES_KEY)
        .agg(
            latest_point_aggregate(in_start_window)["time_val"].alias("start_val"),
            latest_point_aggregate(in_end_window)["time_val"].alias("end_val"),
        )
    )
    change = col("end_val") - col("start_val")
    changed_df = endpoints_df.filter(change != 0).withColumns(
        {"change_val": change, "direction": when(change > 0, "up").otherwise("down")}
    )
    movers_df = top_per_key(
        changed_df,
        ["direction"],
        [F.abs("change_val").desc(), *SERIES_KEY],
        count,
        "mover_rank",
    )
    return movers_df.select(
        "direction", "mover_rank", *SERIES_KEY, "start_val", "end_val", "change_val"
    )


def compute_duration_quantiles(
    observations_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of the readings per form and overall. The overall row has a null ``form_key``.

    Uses the nearest-rank method: the smallest reading whose cumulative share reaches the percentile. Published
    times have such low cardinality that an exact histogram is cheaper than a sketch.
    """
    counts_df = readings(observations_df).groupBy("form_key", "time_val").count()
    with_overall_df = counts_df.withColumn(
        "form_key", explode(array("form_key", lit(None)))
    )
    histogram_df = with_overall_df.groupBy("form_key", "time_val").agg(
        F.sum("count").alias("count")
    )
    cumulative_df = with_running_aggregates(
        histogram_df, ["form_key"], ["time_val"], sums={"below": col("count")}
    )

    # Wrap the join key in a struct to make the join null-safe for the overall row.
    keyed_df = cumulative_df.withColumn("scope", struct("form_key"))
    with_totals_df = lookup_join(
        keyed_df,
        keyed_df.groupBy("scope").agg(F.sum("count").alias("readings")),
        ["scope"],
    )

    def build_percentile_expr(percentile: int) -> Column:
        reaches_percentile = 100 * (col("below") + col("count")) >= percentile * col(
            "readings"
        )
        return F.min(when(reaches_percentile, col("time_val"))).alias(f"p{percentile}")

    return with_totals_df.groupBy("form_key", "readings").agg(
        *map(build_percentile_expr, percentiles)
    )
