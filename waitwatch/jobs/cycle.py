"""The tracker's end-to-end daily pipeline. Each job reads the tables written by the previous one."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from waitwatch.jobs.catalog import enrich_urls, refresh_catalog
from waitwatch.jobs.collect import RunCount, collect_landed, daily_run
from waitwatch.jobs.exports import refresh_history_charts
from waitwatch.plans.precedence import WriteMode
from waitwatch.sources.charts import read_history_traces
from waitwatch.sources.service import ServiceConfig
from waitwatch.sources.stores import history_table


@dataclass(frozen=True)
class LandingLocations:
    """Locations of a cycle's input logs."""

    option_pages: str
    capture: str
    payloads: str
    result_pages: str


@dataclass(frozen=True)
class TrackerLocations:
    """Locations of a cycle's output tables and charts."""

    catalog: str
    responses: str
    history: str
    charts: str
    rejects: str | None = None


@dataclass(frozen=True)
class CycleResult:
    """Options ``added``, ``caught_up`` and ``fetched`` run counts, refreshed dates (``charted``) and all ``lines``."""

    added: int
    caught_up: list[RunCount]
    fetched: list[RunCount]
    charted: set[str]
    lines: DataFrame


def run_cycle(
    spark: SparkSession,
    run_date: datetime.date,
    service: ServiceConfig,
    landing: LandingLocations,
    tracker: TrackerLocations,
) -> CycleResult:
    """Refresh the catalog and its URLs, backfill from the logs, collect ``run_date`` and export the charts.

    Every job is idempotent, so a failed cycle can simply be rerun. Previously processed log records are not
    rewritten, so the charts are refreshed only from the dates that changed.
    """
    catalog = tracker.catalog
    history = tracker.history
    rejects = tracker.rejects
    added_count = refresh_catalog(spark, landing.option_pages, catalog).added
    enrich_urls(spark, landing.capture, catalog)
    log_locations = landing.payloads, landing.result_pages
    backfill_counts = collect_landed(
        spark, catalog, history, *log_locations, rejects, intent=WriteMode.CATCH_UP
    )
    fetch_counts = daily_run(
        spark, run_date, service, catalog, tracker.responses, history, rejects
    )
    refreshed_days = refresh_history_charts(
        history_table(spark, history), tracker.charts
    )
    return CycleResult(
        added_count,
        backfill_counts,
        fetch_counts,
        refreshed_days,
        read_history_traces(spark, tracker.charts),
    )
