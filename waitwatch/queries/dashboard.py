"""Dashboard queries over the stored history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from waitwatch.functions import labels
from waitwatch.jobs.exports import export_history_charts, export_requested_charts
from waitwatch.plans import dashboard as plans
from waitwatch.plans.collect import preview_form_upsert
from waitwatch.schemas import SERIES_KEY
from waitwatch.sources.datasets import read_dataset, read_datasets
from waitwatch.sources.sql import ensure_registered, run_sql
from waitwatch.sources.stores import history_table
from waitwatch.storage import create_workspace

FORM = "Q-100 | Keeper's Permit"

FORM_HISTORY_SQL = """
    SELECT id, rundate, form_key, category_key, office_key,
           concat(category_key, ' - ', office_key) AS catg_office_key, time_val, time_units
    FROM stored_observations
    WHERE form_key = :form
"""
_TABLE_SORT_COLUMNS = ["rundate", "category_key", "office_key", "id"]


def distinct_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the forms available in the dashboard: those with at least one stored observation."""
    return plans.get_distinct_forms(read_dataset(spark, data_dir, "observations"))


def form_history(spark: SparkSession, data_dir: str, form: str = FORM) -> DataFrame:
    """Return one form's processing time history, per category and office."""
    return plans.form_history(read_dataset(spark, data_dir, "observations"), form)


def collected_form_history(
    spark: SparkSession, data_dir: str, form: str = FORM
) -> DataFrame:
    """Return one form's history from the stored observations and the landed responses not yet upserted."""
    inputs = read_datasets(
        spark, data_dir, "observations", "api_payloads", "form_options"
    )
    return plans.sort_by_run_date(preview_form_upsert(*inputs, form)).select(
        "id", *plans.history_columns()
    )


def daily_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table for every form, with one value per date, category and office."""
    return plans.build_daily_table(read_dataset(spark, data_dir, "observations"))


def series_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every form's chart lines as JSON."""
    return export_history_charts(
        read_dataset(spark, data_dir, "observations"), create_workspace(spark, "charts")
    )


def form_chart_on_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the chart for every requested form, as of its latest request."""
    inputs = read_datasets(spark, data_dir, "dashboard_requests", "observations")
    return export_requested_charts(*inputs, create_workspace(spark, "charts"))


def unconverted_unit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that are plotted as months but stored in another unit, such as years."""
    return plans.find_unconverted_series(read_dataset(spark, data_dir, "observations"))


def empty_dashboard_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose each history request that returned no rows, and suggest the forms it may have meant."""
    return plans.diagnose_empty_results(
        *read_datasets(
            spark, data_dir, "dashboard_requests", "observations", "form_options"
        )
    )


def series_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every form's chart lines as arrays, for callers that render their own charts."""
    return plans.build_history_traces(read_dataset(spark, data_dir, "observations"))


def series_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart line label for each series."""
    series = (
        read_dataset(spark, data_dir, "observations").select(*SERIES_KEY).distinct()
    )
    return series.withColumn("catg_office_key", labels.series_label())


def form_filter(spark: SparkSession, data_dir: str, form: str = FORM) -> DataFrame:
    """Filter the stored observations to one form, keeping all columns."""
    return plans.filter_by_form(read_dataset(spark, data_dir, "observations"), form)


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history sorted by run date."""
    sorted_df = plans.sort_by_run_date(read_dataset(spark, data_dir, "observations"))
    return sorted_df.select("id", "form_key", *plans.history_columns())


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history sorted by date, category and office."""
    sorted_df = read_dataset(spark, data_dir, "observations").orderBy(
        *_TABLE_SORT_COLUMNS
    )
    return sorted_df.select("id", "form_key", *plans.history_columns())


def sql_query(spark: SparkSession, data_dir: str, form: str = FORM) -> DataFrame:
    """Query one form's history with parameterized SQL, numbering the rows by date, category and office."""
    tables = {"stored_observations": read_dataset(spark, data_dir, "observations")}
    result = run_sql(
        spark, FORM_HISTORY_SQL, {"form": form}, tables, number_by=_TABLE_SORT_COLUMNS
    )
    return result.rows.select(
        "row_position",
        "rundate",
        "form_key",
        "catg_office_key",
        "time_val",
        "time_units",
    )


def history_as_of_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the volume and freshness of the requested form's stored data as of each history request."""
    return plans.summarize_history_as_of_requests(
        *read_datasets(spark, data_dir, "dashboard_requests", "observations")
    )


def table_ensure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register, load and re-register a history table, then return its row count and id range per day."""
    # Each call uses a unique database name. The database is left in the session catalog for inspection.
    location = create_workspace(spark, "database")
    database = f"waitwatch_{uuid.uuid4().hex}"
    history = history_table(spark, f"{location}/history")
    ensure_registered(history, database, "history", location)
    history.append(read_dataset(spark, data_dir, "observations"))
    ensure_registered(history, database, "history", location)
    return (
        spark.table(f"{database}.history")
        .groupBy("rundate")
        .agg(
            count("*").alias("row_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )
