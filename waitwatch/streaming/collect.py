"""Incremental ingestion of API responses into the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitwatch import schemas
from waitwatch.jobs.collect import (
    LandedBatch,
    RunCount,
    resolve_log_name,
    upsert_observations,
)
from waitwatch.plans.collect import API
from waitwatch.plans.precedence import WriteMode
from waitwatch.sources.datasets import stream_parquet
from waitwatch.streaming.batches import process_available_batches


def collect_incrementally(
    spark: SparkSession,
    catalog_location: str,
    payloads_location: str,
    history_location: str,
    state_location: str,
    rejects_location: str | None = None,
    files_per_batch: int | None = None,
    log: str | None = None,
) -> list[list[RunCount]]:
    """Upsert newly landed responses into the history table, and return the write counts for each batch.

    The history tracks this log's highest ``seq`` for every row, so a late-arriving older response never
    overwrites a newer one, and the result does not depend on how files are split into batches. The log is
    identified by its location unless ``log`` provides a name.
    """
    batch_counts = []
    log_name = log or resolve_log_name(spark, payloads_location)
    locations = catalog_location, history_location, rejects_location

    def process_batch(payloads_df: DataFrame) -> None:
        batch_counts.append(
            upsert_observations(
                spark,
                [LandedBatch(API, log_name, payloads_df)],
                *locations,
                WriteMode.CATCH_UP,
            )
        )

    process_available_batches(
        stream_parquet(
            spark, payloads_location, schemas.PAYLOADS_SCHEMA, files_per_batch
        ),
        state_location,
        process_batch,
    )
    return batch_counts
