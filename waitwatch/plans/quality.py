"""Data quality metrics for collected observations: rejects, gaps, coverage and publication lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    max_by,
    size,
    sort_array,
    struct,
    trunc,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from waitwatch.functions.dates import month_start, parse_published_date
from waitwatch.functions.durations import MONTHS
from waitwatch.functions.numbers import is_finite
from waitwatch.functions.text import normalize_message
from waitwatch.operators.keyed import latest_per_key, union_by_name
from waitwatch.plans.collect import is_reject
from waitwatch.schemas import SERIES_KEY

# 2^15 HyperLogLog registers give a distinct count with about 0.6% standard error, at 16 KiB per sketch.
SKETCH_BITS = 15


def rejects(observations: DataFrame) -> DataFrame:
    """Return the observations that have a message instead of a processing time."""
    return observations.filter(is_reject())


def summarize_runs(observations: DataFrame) -> DataFrame:
    """Count total rows, rejects, times in months, unusable rows, distinct forms and late writes per run date."""
    in_months = ~is_reject() & (col("time_units") == MONTHS) & is_finite("time_val")
    return observations.groupBy("rundate").agg(
        count("*").alias("recorded"),
        count_if(is_reject()).alias("rejects"),
        count_if(in_months).alias("in_months"),
        (count_if(~is_reject()) - count_if(in_months)).alias("unusable"),
        count_distinct("form_key").alias("forms"),
        count_if(col("written_at").cast("date") > col("rundate")).alias("late"),
    )


def find_collection_gaps(observations: DataFrame) -> DataFrame:
    """Find the missing date ranges within each series and count how many of those days had no run at all.

    Both collected arrays, a series' dates and all run dates, are bounded by the number of calendar days.
    """

    def gap_bounds(day: Column, next_day: Column) -> Column:
        return struct(
            date_add(day, 1).alias("gap_start"), date_sub(next_day, 1).alias("gap_end")
        )

    series_days = observations.groupBy(*SERIES_KEY).agg(
        sort_array(collect_set("rundate")).alias("days")
    )
    ranges = zip_with("days", F.slice("days", 2, size("days")), gap_bounds)
    gaps = series_days.select(
        *SERIES_KEY,
        inline(F.filter(ranges, lambda gap: gap["gap_start"] <= gap["gap_end"])),
    )

    run_days = (
        observations.select("rundate")
        .distinct()
        .select(collect_list("rundate"))
        .scalar()
    )
    missed_days = datediff("gap_end", "gap_start") + 1
    days_with_run = size(
        F.filter("run_days", lambda day: day.between(col("gap_start"), col("gap_end")))
    )
    return gaps.withColumn("run_days", run_days).select(
        *gaps.columns,
        missed_days.alias("missed_days"),
        (missed_days - days_with_run).alias("days_without_run"),
    )


def find_reject_streaks(observations: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of days on which a series had only rejects. Missing days neither extend nor break a streak.

    Failed days belong to the same streak if they are followed by the same number of successful days. Only the
    rejects therefore need row-level processing; all other rows are aggregated to one set of dates per series.
    """
    successes = (
        observations.filter(~is_reject())
        .groupBy(*SERIES_KEY)
        .agg(collect_set("rundate").alias("good_days"))
    )
    daily_rejects = latest_per_key(
        rejects(observations).select(*SERIES_KEY, "rundate", "id", "form_result_msg"),
        ["rundate", *SERIES_KEY],
        "id",
    )
    day = col("rundate")
    success_days = coalesce("good_days", array())
    failures = daily_rejects.join(successes, SERIES_KEY, "left").filter(
        ~array_contains(success_days, day)
    )
    streak_id = size(F.filter(success_days, lambda success_day: success_day > day))
    streaks = (
        failures.withColumn("good_after", streak_id)
        .groupBy(*SERIES_KEY, "good_after")
        .agg(
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            count("*").alias("failed_days"),
            (col("good_after") == 0).alias("ongoing"),
            max_by("form_result_msg", day).alias("last_message"),
        )
    )
    return streaks.filter(col("failed_days") >= min_days).drop("good_after")


def compute_publication_lag(observations: DataFrame) -> DataFrame:
    """Summarize the lag in days between publication and collection, per form and month."""
    publication_date = col("publication_date")
    lag = col("lag")
    lags = observations.withColumn(
        "lag", datediff("rundate", parse_published_date(publication_date))
    )
    return lags.groupBy("form_key", month_start("rundate").alias("month_start")).agg(
        count(lag).alias("dated"),
        count_if(publication_date.isNull()).alias("undated"),
        (count(publication_date) - count(lag)).alias("unreadable"),
        avg(lag).alias("mean_lag_days"),
        F.max(lag).alias("max_lag_days"),
    )


def estimate_series_coverage(observations: DataFrame) -> DataFrame:
    """Estimate distinct counts of tracked and rejected series, per week and overall (null ``week_start``).

    The overall row merges the weekly HLL sketches, so the labels are hashed once and never shuffled.
    """
    series_hash = xxhash64(*SERIES_KEY)
    weekly = observations.groupBy(trunc("rundate", "week").alias("week_start")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(series_hash, SKETCH_BITS).alias("tracked_series"),
        hll_sketch_agg(when(is_reject(), series_hash), SKETCH_BITS).alias(
            "rejected_series"
        ),
    )
    hll_cols = ("tracked_series", "rejected_series")
    overall = weekly.agg(
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in hll_cols),
    )
    return union_by_name(weekly, overall).withColumns(
        {name: hll_sketch_estimate(name) for name in hll_cols}
    )


def find_frequent_reject_patterns(
    observations: DataFrame, min_share: float = 0.004
) -> DataFrame:
    """Return the message patterns that account for at least ``min_share`` of all rejects, with exact counts."""
    patterns = (
        rejects(observations)
        .groupBy(normalize_message("form_result_msg").alias("pattern"))
        .agg(count("*").alias("estimated_rows"))
    )
    with_total = patterns.withColumn(
        "total_rejects", rejects(observations).select(count("*")).scalar()
    )
    return with_total.filter(col("estimated_rows") >= min_share * col("total_rejects"))


def compute_service_request_backlog(observations: DataFrame) -> DataFrame:
    """Summarize the days between the published service request date and the run date, per form and month."""
    request_date = col("service_request_date")
    backlog_days = col("days")
    backlogs = observations.withColumn(
        "days", datediff("rundate", parse_published_date(request_date))
    )
    return backlogs.groupBy(
        "form_key", month_start("rundate").alias("month_start")
    ).agg(
        count(backlog_days).alias("dated"),
        count_if(request_date.isNull()).alias("undated"),
        (count(request_date) - count(backlog_days)).alias("unreadable"),
        F.min(backlog_days).alias("min_backlog_days"),
        avg(backlog_days).alias("mean_backlog_days"),
        F.max(backlog_days).alias("max_backlog_days"),
    )
