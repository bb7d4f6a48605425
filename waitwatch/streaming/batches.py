"""Helpers for processing a stream in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from waitwatch.sources.table import Table


def process_available_batches(
    stream_df: DataFrame,
    state_location: str,
    process_batch: Callable[[DataFrame], None],
) -> None:
    """Call ``process_batch`` on each micro-batch of data that has arrived since the last run, then stop.

    The uncommitted batch is reprocessed after a failure, so ``process_batch`` must be idempotent.
    """
    query = (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", f"{state_location}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def append_to_ledger(batch_df: DataFrame, ledger: Table) -> set[str]:
    """Append a batch to a ledger table and return the affected partitions.

    A retried batch is appended again, so readers of the ledger must deduplicate.
    """
    ledger.append(batch_df, regroup=False)
    return ledger.partitions_of(batch_df)


def maintain_materialized_view(
    stream_df: DataFrame,
    state_location: str,
    ledger: Table,
    view: Table,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Incrementally maintain ``view`` as the result of applying ``transform`` to all rows received so far.

    Each view partition must depend only on the ledger partition with the same value.
    """

    def refresh_view(batch_df: DataFrame) -> None:
        affected_partitions = append_to_ledger(batch_df, ledger)
        view.replace_partitions(
            affected_partitions, transform(ledger.read(affected_partitions))
        )

    process_available_batches(stream_df, state_location, refresh_view)
