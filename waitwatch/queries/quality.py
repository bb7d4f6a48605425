"""Data quality reports on the collected observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitwatch.jobs.exports import export_rejects
from waitwatch.plans import quality as plans
from waitwatch.schemas import SERIES_KEY
from waitwatch.sources.datasets import read_dataset
from waitwatch.storage import create_workspace


def reject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored observations that failed to parse as a separate dataset and return them."""
    rejects = export_rejects(
        read_dataset(spark, data_dir, "observations"),
        create_workspace(spark, "rejects"),
    )
    return rejects.select(
        "id", "rundate", *SERIES_KEY, "publication_date", "form_result_msg"
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recorded options, parsed processing times, rejects and late writes of each daily run."""
    return plans.summarize_runs(read_dataset(spark, data_dir, "observations"))


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges missing from each series, distinguishing missed runs from missed options."""
    return plans.find_collection_gaps(read_dataset(spark, data_dir, "observations"))


def reject_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series with consecutive rejects, and flag whether each streak is ongoing."""
    return plans.find_reject_streaks(read_dataset(spark, data_dir, "observations"))


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between publication and collection, per form and month."""
    return plans.compute_publication_lag(read_dataset(spark, data_dir, "observations"))


def service_request_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between the published service request date and the run date, per form and month."""
    return plans.compute_service_request_backlog(
        read_dataset(spark, data_dir, "observations")
    )


def series_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of tracked series and series with a reject, per week and overall."""
    return plans.estimate_series_coverage(read_dataset(spark, data_dir, "observations"))


def frequent_reject_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent reject message patterns."""
    return plans.find_frequent_reject_patterns(
        read_dataset(spark, data_dir, "observations")
    )
