"""Dashboard queries over the observation history: the form list, and each form's table and chart."""

from __future__ import annotations

import datetime
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    datediff,
    expr,
    flatten,
    get,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from waitwatch.functions.dates import hour_start, month_start, timestamp_ntz_literal
from waitwatch.functions.durations import MONTHS
from waitwatch.functions.labels import CODE_SEPARATOR, form_code, series_label
from waitwatch.functions.numbers import finite_or_null, is_finite
from waitwatch.operators.joins import lookup_join
from waitwatch.operators.keyed import latest_per_key, union_by_name
from waitwatch.operators.ordered import with_running_aggregates
from waitwatch.operators.sizing import num_tasks_for_df
from waitwatch.schemas import SERIES_KEY

HISTORY_ROUTE = "/results"
NEAR_MISS_REASONS = ["no_rows_yet", "padding", "wrong_case", "code_only"]


def get_distinct_forms(observations: DataFrame) -> DataFrame:
    """Return the distinct forms that have observations, including forms with only rejected rows."""
    return observations.select("form_key").distinct()


def filter_by_form(observations: DataFrame, form: str) -> DataFrame:
    """Return the rows whose form label matches exactly. The label is a literal, never interpolated into SQL."""
    return observations.filter(col("form_key") == form)


def history_columns() -> list[Column | str]:
    return [
        "rundate",
        series_label().alias("catg_office_key"),
        "time_val",
        "time_units",
    ]


def sort_by_run_date(observations: DataFrame) -> DataFrame:
    """Sort by run date. Using id as a secondary sort key lets one day's rows span multiple partitions."""
    return observations.orderBy("rundate", "id")


def form_history(observations: DataFrame, form: str) -> DataFrame:
    """Return a form's wait times by run date, per category and office. Rejected rows are kept with a null value."""
    return sort_by_run_date(filter_by_form(observations, form)).select(
        *history_columns()
    )


def build_daily_table(observations: DataFrame) -> DataFrame:
    """Deduplicate to one row per day and series, keeping the value and unit of the highest id.

    Range partitioning on the output order first lets deduplication and ordering share one shuffle and one sort.
    """
    sort_cols = ["form_key", "rundate", "category_key", "office_key"]
    df = observations.select("id", "rundate", *SERIES_KEY, "time_val", "time_units")
    daily = latest_per_key(
        df.repartitionByRange(num_tasks_for_df(df), *sort_cols), sort_cols, "id"
    ).drop("id")
    return daily.orderBy(*sort_cols)


def build_history_traces(
    observations: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Build one chart trace per form and ``name``, as parallel arrays of dates (``x``) and nullable values (``y``).

    Each month of a trace is sorted separately and its ids dropped, so the final task only concatenates sorted segments.
    Repartitioning by month first avoids sort spills. Pass ``num_partitions`` if the input is expensive to count.
    """
    point = struct("rundate", "id", finite_or_null(col("time_val")).alias("value"))
    segment_key = {
        "form_key": col("form_key"),
        "name": series_label(),
        "month": month_start("rundate"),
    }
    by_month = (
        observations.withColumns(segment_key)
        .repartition(num_partitions or num_tasks_for_df(observations), *segment_key)
        .groupBy(*segment_key)
    )
    points = sort_array(collect_list(point))
    segments = by_month.agg(points["rundate"].alias("x"), points["value"].alias("y"))
    sorted_segments = sort_array(collect_list(struct("month", "x", "y")))
    return segments.groupBy("form_key", "name").agg(
        *(flatten(sorted_segments[axis]).alias(axis) for axis in "xy")
    )


def merge_history_traces(
    current_traces: DataFrame, unchanged_days: Collection[str], new_traces: DataFrame
) -> DataFrame:
    """Merge the points of ``current_traces`` on ``unchanged_days`` with ``new_traces``, which cover all other days.

    Both inputs come from ``build_history_traces``. ``is_changed`` flags traces that differ from their current version.
    A trace with no remaining points is still returned.
    """

    def to_points(trace_col: str) -> Column:
        def to_point(day: Column, index: Column) -> Column:
            return struct(
                day.alias("x"),
                index.alias("place"),
                get(f"{trace_col}.y", index).alias("y"),
            )

        return coalesce(transform(f"{trace_col}.x", to_point), array())

    join_key = ["form_key", "name"]
    sides = {"shown": current_traces, "fresh": new_traces}
    current_df, new_df = (
        df.select(*join_key, struct("x", "y").alias(side)) for side, df in sides.items()
    )
    days = [datetime.date.fromisoformat(day) for day in unchanged_days]
    merged = sort_array(
        concat(
            F.filter(to_points("shown"), lambda point: point["x"].isin(days)),
            to_points("fresh"),
        )
    )
    traces = (
        current_df.join(new_df, join_key, "full")
        .withColumn("points", merged)
        .select(*join_key, "points.x", "points.y", "shown")
    )
    return traces.withColumn("is_changed", expr("NOT struct(x, y) <=> shown")).drop(
        "shown"
    )


def visible_since() -> Column:
    """Return the time a row became visible. Rows imported from a dump have no write time and predate all requests."""
    return coalesce("written_at", timestamp_ntz_literal(datetime.datetime.min))


def get_history_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct form history requests: ``request_id``, requested ``form_key`` and request time (``moment``)."""
    history_requests = requests.filter(col("route") == HISTORY_ROUTE)
    return history_requests.selectExpr(
        "request_id", "form_names AS form_key", "requested_at AS moment"
    ).distinct()


def build_requested_traces(
    history_requests: DataFrame, observations: DataFrame
) -> DataFrame:
    """Build the traces as of each history request (one per form), numbered within the request by first date."""
    visible_rows = lookup_join(observations, history_requests, ["form_key"]).filter(
        visible_since() <= col("moment")
    )
    traces = build_history_traces(visible_rows, num_tasks_for_df(observations))
    request_traces = lookup_join(traces, history_requests, ["form_key"]).withColumn(
        "first_date", get("x", 0)
    )
    numbered = with_running_aggregates(
        request_traces, ["form_key"], ["first_date", "name"], sums={"earlier": lit(1)}
    )
    return numbered.selectExpr(
        "form_key", "name", "request_id", "int(earlier + 1) AS line_no", "x", "y"
    )


def find_unconverted_series(observations: DataFrame) -> DataFrame:
    """Summarize, per series and unit, the rows that are plotted on the months axis despite not being in months."""
    unit_stats = (
        observations.filter(is_finite("time_val"))
        .groupBy(*SERIES_KEY, "time_units")
        .agg(
            count("*").alias("row_count"),
            F.min("rundate").alias("first_date"),
            F.max("rundate").alias("last_date"),
            F.max(struct("rundate", "id", "time_val"))["time_val"].alias("latest_val"),
        )
    )
    in_months = col("time_units").eqNullSafe(MONTHS)
    months_counts = unit_stats.filter(in_months).select(
        *SERIES_KEY, col("row_count").alias("months_rows")
    )
    return lookup_join(
        unit_stats.filter(~in_months), months_counts, SERIES_KEY, "left"
    ).fillna(0, "months_rows")


def diagnose_empty_results(
    requests: DataFrame, observations: DataFrame, options: DataFrame
) -> DataFrame:
    """Return the history requests with empty results, with the ``reason`` and the likely intended ``matching_forms``.

    Known labels and requested strings are both expanded into normalized variants, which are matched with an equi-join.
    """
    label = col("form_key")
    first_written = F.min("written_at").alias("first_written")
    labels = union_by_name(
        observations.select(label, visible_since().alias("written_at")),
        options.select(label),
    )
    labels = labels.groupBy(label).agg(first_written)
    history_requests = lookup_join(
        get_history_requests(requests), labels, ["form_key"], "left"
    )
    empty_requests = history_requests.filter(
        "first_written IS NULL OR first_written > moment"
    )

    def trim_whitespace(text: Column) -> Column:
        return btrim(text, lit(" \t\n\x0b\x0c\r"))

    def explode_variants(df: DataFrame, code: Column) -> DataFrame:
        variants = array(
            label,
            trim_whitespace(label),
            upper(trim_whitespace(label)),
            upper(trim_whitespace(code)),
        )
        return df.select(label, posexplode(variants).alias("test", "spelling"))

    known_variants = explode_variants(
        labels, when(label.contains(CODE_SEPARATOR), form_code(label))
    ).groupBy("test", "spelling")
    known_variants = known_variants.agg(sort_array(collect_list(label)).alias("forms"))
    matches = lookup_join(
        explode_variants(empty_requests.select(label).distinct(), label),
        known_variants,
        ["test", "spelling"],
    )
    best_matches = matches.groupBy(label).agg(
        F.min("test").alias("test"), min_by("forms", "test").alias("forms")
    )
    has_form = trim_whitespace(label) != ""
    reason = coalesce(get(lit(NEAR_MISS_REASONS), "test"), lit("unknown_form"))
    return lookup_join(empty_requests, best_matches, ["form_key"], "left").select(
        "request_id",
        label.alias("form_names"),
        when(has_form, reason).otherwise("no_form").alias("reason"),
        coalesce(when(has_form, col("forms")), array()).alias("matching_forms"),
    )


def summarize_history_as_of_requests(
    requests: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the row count, series count and data freshness of the requested form as of each history request.

    Writes and requests are unioned into one timeline per form, and running aggregates give the point-in-time values.
    A write's exact timestamp only matters in hours when its form was requested. All other writes are truncated
    to the hour and pre-aggregated into one row before the timeline is sorted.
    """
    history_requests = get_history_requests(requests)
    form_requests = history_requests.filter(col("form_key").isNotNull())
    request_hours = form_requests.select(
        "form_key", hour_start(col("moment")).alias("hour"), lit(True).alias("busy")
    )

    observations = observations.withColumn("written_at", visible_since())
    written_at = col("written_at")
    writes = observations.select(
        "form_key", "rundate", written_at, hour_start(written_at).alias("hour")
    )
    new_rows = (
        lookup_join(writes, request_hours.distinct(), ["form_key", "hour"], "left")
        .groupBy(
            "form_key",
            when(col("busy"), written_at).otherwise(col("hour")).alias("moment"),
        )
        .agg(count("*").alias("visible_rows"), F.max("rundate").alias("latest_rundate"))
    )
    new_series = (
        observations.groupBy(*SERIES_KEY)
        .agg(F.min(written_at).alias("moment"))
        .groupBy("form_key", "moment")
        .agg(count("*").alias("visible_series"))
    )

    # Writes have a null request id, so they sort before a request with the same timestamp and are visible to it.
    timeline = with_running_aggregates(
        union_by_name(form_requests, new_rows, new_series),
        ["form_key"],
        ["moment", "request_id"],
        sums={name: col(name) for name in ("visible_rows", "visible_series")},
        maxima={"latest_rundate": col("latest_rundate")},
    )
    results = union_by_name(
        timeline.filter(col("request_id").isNotNull()),
        history_requests.filter(col("form_key").isNull()),
    )
    return results.fillna(0, ["visible_rows", "visible_series"]).select(
        "request_id",
        "visible_rows",
        "visible_series",
        "latest_rundate",
        datediff(col("moment").cast("date"), "latest_rundate").alias("age_days"),
    )
