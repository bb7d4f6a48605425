"""Queries that run each streaming monitor over all available data in a directory and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitwatch.sources.datasets import dataset_location, dataset_locations
from waitwatch.storage import create_workspace
from waitwatch.streaming.alerts import watch_changes
from waitwatch.streaming.fetches import (
    watch_fallbacks,
    watch_fetch_health,
    watch_retry_bursts,
)
from waitwatch.streaming.orders import watch_order_requests


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses, failed fetches and replays per hour."""
    return watch_fetch_health(
        spark,
        dataset_location(data_dir, "api_payloads"),
        create_workspace(spark, "stream"),
    )


def stream_retry_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect options that were fetched repeatedly within minutes."""
    return watch_retry_bursts(
        spark,
        dataset_location(data_dir, "api_payloads"),
        create_workspace(spark, "stream"),
    )


def stream_fallback_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join failed JSON fetches to the result pages that could serve as fallbacks."""
    payloads, pages = dataset_locations(data_dir, "api_payloads", "result_pages")
    return watch_fallbacks(spark, payloads, pages, create_workspace(spark, "stream"))


def stream_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points at which a published processing time changed by more than 25%."""
    return watch_changes(
        spark,
        dataset_location(data_dir, "observations"),
        create_workspace(spark, "stream"),
    )


def stream_order_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of every order request: ok, conflict, not found or invalid."""
    orders, requests = dataset_locations(data_dir, "order_store", "order_requests")
    return watch_order_requests(
        spark, orders, requests, create_workspace(spark, "stream")
    ).drop("requested_at")
