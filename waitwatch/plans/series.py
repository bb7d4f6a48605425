"""Time series analyses of processing times.

Most functions take the output of ``points.get_daily_points``, so a job that uses several aggregates the history once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    datediff,
    explode,
    first,
    lag,
    lead,
    least,
    lit,
    regr_slope,
    row_number,
    sequence,
    size,
    sort_array,
    unix_date,
    when,
)

from waitwatch.functions.dates import month_start
from waitwatch.functions.numbers import median_of_sorted
from waitwatch.functions.scores import POINTS_FOR_VERDICT, verdict
from waitwatch.plans.points import series_window, get_latest_points
from waitwatch.schemas import SERIES_KEY


def value_periods(points: DataFrame) -> DataFrame:
    """Collapse consecutive points with the same value into validity periods. Missing days do not end a period."""
    window = series_window()
    with_next = points.withColumns(
        {
            "position": row_number().over(window),
            "first_date": first("rundate").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "next_date": lead("rundate").over(window),
            "next_val": lead("time_val").over(window),
        }
    )
    period_ends = with_next.filter(~col("time_val").eqNullSafe(col("next_val")))
    return period_ends.select(
        *SERIES_KEY,
        coalesce(lag("next_date").over(window), "first_date").alias("valid_from"),
        col("rundate").alias("last_seen"),
        col("next_date").alias("valid_to"),
        "time_val",
        (col("position") - lag("position", default=0).over(window))
        .cast("long")
        .alias("points"),
    )


def summarize_current_values(points: DataFrame, today: Column) -> DataFrame:
    """Return each series' latest value, its age as of ``today``, and the most recent point with a different value."""
    window = series_window()
    last_seen = points.groupBy(*SERIES_KEY, "time_val").agg(
        F.max("rundate").alias("rundate")
    )
    values = last_seen.select(
        *SERIES_KEY,
        "rundate",
        "time_val",
        datediff(today, "rundate").alias("age_days"),
        lag("time_val").over(window).alias("previous_val"),
        lag("rundate").over(window).alias("previous_date"),
        lead("rundate").over(window).isNull().alias("is_latest"),
    )
    return values.filter("is_latest").drop("is_latest")


def forward_fill_days(
    points: DataFrame, today: Column, max_fill_days: int = 7
) -> DataFrame:
    """Forward-fill missing days for at most ``max_fill_days`` after each point, up to ``today``."""
    gap_days = datediff(lead("rundate").over(series_window()), "rundate") - 1
    with_gaps = points.withColumn("until_next", gap_days)
    fill_days = least(lit(max_fill_days), col("until_next"), datediff(today, "rundate"))
    fillable = with_gaps.withColumn("reach", fill_days).filter(col("reach") >= 0)
    filled = fillable.withColumn("stale_days", explode(sequence(lit(0), "reach")))
    return filled.select(
        *SERIES_KEY,
        date_add("rundate", "stale_days").alias("rundate"),
        "time_val",
        "stale_days",
    )


def compute_rolling_stats(points: DataFrame, window_days: int = 30) -> DataFrame:
    """Add the rolling count, mean, min and max of each series over the trailing ``window_days`` calendar days."""
    trailing_window = series_window().rangeBetween(1 - window_days, 0)
    return points.withColumns(
        {
            "points": count("*").over(trailing_window),
            "mean_val": avg("time_val").over(trailing_window),
            "min_val": F.min("time_val").over(trailing_window),
            "max_val": F.max("time_val").over(trailing_window),
        }
    )


def classify_monthly_trends(observations: DataFrame) -> DataFrame:
    """Classify whether each series' wait time increased in its latest month, using the last point of each month."""
    monthly = get_latest_points(observations, month=month_start("rundate"))
    window = Window.partitionBy(*SERIES_KEY).orderBy("month")
    with_previous = monthly.select(
        *SERIES_KEY,
        row_number().over(window).cast("long").alias("month_count"),
        col("month").alias("last_month"),
        lag("time_val").over(window).alias("previous_val"),
        col("time_val").alias("last_val"),
        lead("month").over(window).alias("next_month"),
    )
    latest = with_previous.filter(
        col("next_month").isNull() & (col("month_count") >= POINTS_FOR_VERDICT)
    )
    return latest.drop("next_month").withColumn(
        "verdict", verdict(col("previous_val"), col("last_val"))
    )


def fit_linear_trends(points: DataFrame, min_points: int = 3) -> DataFrame:
    """Fit a least-squares line to each series, returning its slope per calendar day and its last fitted value."""
    day = unix_date("rundate")
    value = col("time_val")
    # Merging partial means introduces floating-point error, so force a zero slope for constant series.
    slope = when(F.min(value) == F.max(value), 0.0).otherwise(regr_slope(value, day))
    trends = points.groupBy(*SERIES_KEY).agg(
        count("*").alias("points"),
        F.min("rundate").alias("first_date"),
        F.max("rundate").alias("last_date"),
        slope.alias("months_per_day"),
        (avg(value) + slope * (F.max(day) - avg(day))).alias("fitted_last"),
    )
    return trends.filter(col("points") >= min_points)


def detect_spikes(
    points: DataFrame,
    window_days: int = 7,
    factor: float = 3.0,
    min_neighbours: int = 5,
) -> DataFrame:
    """Return points above ``factor * median`` or below ``median / factor`` of neighbours within ``window_days``."""
    value = col("time_val")
    median = col("median_val")
    preceding = collect_list(value).over(series_window().rangeBetween(-window_days, -1))
    following = collect_list(value).over(series_window().rangeBetween(1, window_days))
    with_neighbours = points.withColumn(
        "around", sort_array(concat(preceding, following))
    )
    with_median = with_neighbours.withColumns(
        {
            "median_val": median_of_sorted(col("around")),
            "neighbours": size("around").cast("long"),
        }
    ).drop("around")
    direction = when(value > factor * median, "high").when(
        factor * value < median, "low"
    )
    flagged = with_median.withColumn("direction", direction)
    return flagged.filter(
        (col("neighbours") >= min_neighbours) & col("direction").isNotNull()
    )
