"""Reports on the monthly event totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from waitwatch.functions import scores
from waitwatch.jobs.exports import export_impact_charts
from waitwatch.plans import impact as plans
from waitwatch.schemas import MONTHLY_EVENTS_SCHEMA
from waitwatch.sources.datasets import read_dataset
from waitwatch.storage import create_workspace


def _load_impact_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.impact_requests(read_dataset(spark, data_dir, "dashboard_requests"))


def _load_monthly_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "central_results")


def impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a score series and a trend verdict per selected actor for every impact request."""
    return export_impact_charts(
        _load_impact_requests(spark, data_dir),
        _load_monthly_events(spark, data_dir),
        create_workspace(spark, "charts"),
    )


def trend_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the trend of every state and actor as up or down, based on its last two scores."""
    return plans.trend_verdicts(_load_monthly_events(spark, data_dir))


def actor_filter_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """For requests with no actor filter, return the state's rows since 2013, newest first."""
    return plans.whole_state_rows(
        _load_impact_requests(spark, data_dir), _load_monthly_events(spark, data_dir)
    )


def actor_filter_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """For requests that select one actor, return that actor's rows since 2010."""
    requests = _load_impact_requests(spark, data_dir).filter(size("actors") == 1)
    return plans.chosen_actor_rows(
        requests, _load_monthly_events(spark, data_dir)
    ).select("request_id", *MONTHLY_EVENTS_SCHEMA.names)


def actor_filter_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """For requests that select several actors, return their rows since 2013. Repeated actors are deduplicated."""
    requests = _load_impact_requests(spark, data_dir).filter(size("actors") > 1)
    actor_rows = plans.chosen_actor_rows(
        requests, _load_monthly_events(spark, data_dir), repeats=False
    )
    return actor_rows.select("request_id", *MONTHLY_EVENTS_SCHEMA.names)


def actor_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the underlying data for every line of every impact chart."""
    chart_rows = plans.charted_rows(
        _load_impact_requests(spark, data_dir), _load_monthly_events(spark, data_dir)
    )
    return chart_rows.select(
        "request_id",
        "actor_position",
        "event_year",
        "month_year",
        "actor_type",
        "events_count",
        "norm_scale",
    )


def sort_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort each impact request's rows by month: ascending if it selects actors, otherwise descending."""
    return plans.rows_in_month_order(
        _load_impact_requests(spark, data_dir), _load_monthly_events(spark, data_dir)
    )


def impact_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the impact score to every monthly total."""
    return _load_monthly_events(spark, data_dir).withColumn(
        "score", scores.impact_score()
    )


def numeric_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the year and month of every monthly total to numbers. Malformed values become null."""
    return plans.with_numbers(_load_monthly_events(spark, data_dir))


def text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every impact request normalized for matching, with its uppercased state and list of actors."""
    return _load_impact_requests(spark, data_dir)
