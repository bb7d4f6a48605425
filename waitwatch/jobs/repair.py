"""Jobs that repair a failed daily run from another copy of its responses, without refetching.

A repair overwrites the row of every catalog option that has a response in the copy, regardless of which run, copy or
collector wrote it, unless the row came from a later response in the same copy. All other rows are left unchanged.
"""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

from waitwatch.jobs.collect import (
    LandedBatch,
    RunCount,
    resolve_log_name,
    read_landed_batch,
    upsert_observations,
)
from waitwatch.plans.collect import API
from waitwatch.plans.precedence import WriteMode
from waitwatch.sources.saved_responses import to_payloads, read_saved_responses


def repair_from_log(
    spark: SparkSession,
    run_date: datetime.date,
    payloads_location: str,
    catalog_location: str,
    history_location: str,
    rejects_location: str | None = None,
) -> RunCount:
    """Repair ``run_date`` from a log of landed JSON responses, and return the counts of rows and rejects written."""
    batch = read_landed_batch(spark, API, payloads_location, run_date)
    return _repair(
        spark, run_date, batch, catalog_location, history_location, rejects_location
    )


def repair_from_files(
    spark: SparkSession,
    run_date: datetime.date,
    saved_location: str,
    catalog_location: str,
    history_location: str,
    rejects_location: str | None = None,
) -> RunCount:
    """Like ``repair_from_log``, but from a directory of saved responses. Files for other dates are not read."""
    payloads_df = to_payloads(read_saved_responses(spark, saved_location, run_date))
    batch = LandedBatch(API, resolve_log_name(spark, saved_location), payloads_df)
    return _repair(
        spark, run_date, batch, catalog_location, history_location, rejects_location
    )


def _repair(
    spark: SparkSession,
    run_date: datetime.date,
    batch: LandedBatch,
    *locations: str | None,
) -> RunCount:
    counts = upsert_observations(
        spark, [batch], *locations, intent=WriteMode.REPAIR, run_date=run_date
    )
    return counts[0] if counts else RunCount(run_date, API, options=0, rejects=0)
