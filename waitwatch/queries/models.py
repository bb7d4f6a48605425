"""Queries that fit the models and return their output with the data needed to evaluate them."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from waitwatch.models import causes, estimates, forecast, risk, shapes, slowdown
from waitwatch.sources.datasets import read_dataset, read_datasets

CUTOFF = datetime.date(2024, 3, 31)
PROFILE_MONTHS = (
    datetime.date(2023, 12, 1),
    *(datetime.date(2024, month, 1) for month in range(1, 5)),
)


def duration_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Forecast each series' processing time four weeks ahead as of the cutoff, alongside the actual value."""
    return forecast.forecast(read_dataset(spark, data_dir, "observations"), cutoff)


def reject_risk_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Predict the reject probability of every row after the cutoff, alongside the actual outcome."""
    return risk.compute_risk_scores(
        read_dataset(spark, data_dir, "observations"),
        cutoff + datetime.timedelta(days=1),
    )


def series_shape_clusters(
    spark: SparkSession, data_dir: str, months: Sequence[datetime.date] = PROFILE_MONTHS
) -> DataFrame:
    """Cluster the series into four groups by the shape of their history, such as falling, flat, peaked or rising."""
    return shapes.cluster_series_by_shape(
        read_dataset(spark, data_dir, "observations"), months
    )


def missing_time_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each catalog option's processing time from other series, alongside its observed value, if any."""
    return estimates.estimate_processing_times(
        *read_datasets(spark, data_dir, "form_options", "observations")
    )


def office_slowdown_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much slower or faster each office is than its peers on the same categories."""
    return slowdown.compute_slowdown_factors(
        read_dataset(spark, data_dir, "observations")
    )


def reject_message_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every distinct reject message by root cause."""
    return causes.classify_reject_messages(
        read_dataset(spark, data_dir, "observations")
    )
