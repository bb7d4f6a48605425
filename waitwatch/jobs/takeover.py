"""Migrate an existing tracker from dumps of its catalog and history."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from waitwatch.jobs.collect import RunCount, daily_run, read_options
from waitwatch.jobs.imports import (
    ImportCounts,
    import_catalog_dump,
    import_history_dump,
)
from waitwatch.plans.dumps import check_series_continuity
from waitwatch.sources.service import ServiceConfig
from waitwatch.sources.stores import history_table


@dataclass(frozen=True)
class DumpLocations:
    """Locations of the catalog and history dumps, and of the table for their corrupt records (``unreadable``)."""

    catalog: str
    history: str
    unreadable: str


@dataclass(frozen=True)
class TakeoverResult:
    """Counts for each import and for the first daily run (``fetched``), and the continuity status of all ``series``."""

    catalog: ImportCounts
    history: ImportCounts
    fetched: list[RunCount]
    series: DataFrame


def take_over(
    spark: SparkSession,
    run_date: datetime.date,
    service: ServiceConfig,
    dumps: DumpLocations,
    catalog_location: str,
    responses_location: str,
    history_location: str,
) -> TakeoverResult:
    """Import both dumps, collect ``run_date`` for the imported options, and check series continuity.

    Every step is idempotent, so a failed migration can simply be rerun.
    """
    catalog_counts = import_catalog_dump(
        spark, dumps.catalog, catalog_location, dumps.unreadable
    )
    history_counts = import_history_dump(
        spark, dumps.history, history_location, dumps.unreadable
    )
    fetch_counts = daily_run(
        spark, run_date, service, catalog_location, responses_location, history_location
    )
    history_df = history_table(spark, history_location).read()
    catalog_df = read_options(spark, catalog_location)
    return TakeoverResult(
        catalog_counts,
        history_counts,
        fetch_counts,
        check_series_continuity(history_df, catalog_df, run_date),
    )
