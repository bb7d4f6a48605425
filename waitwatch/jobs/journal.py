"""The order request journal and its compaction job.

A key's row in ``folds`` is the source of truth for which of its requests are compacted. Requests are copied to their
destination before that row changes and deleted from the source only afterwards, so a failure at any point cannot
lose or duplicate data.
"""

from __future__ import annotations

import datetime
import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from waitwatch.operators.joins import lookup_join
from waitwatch.operators.keyed import anti_join
from waitwatch.operators.observed import materialize_with_metrics
from waitwatch.plans import folding
from waitwatch.schemas import ORDER_KEY
from waitwatch.sources import stores
from waitwatch.sources.table import Table
from waitwatch.storage import interim_tables, stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Journal:
    """Four identically bucketed tables. The ``archive`` holds compacted requests and is not read on the normal path."""

    outcomes: Table
    snapshots: Table
    folds: Table
    archive: Table

    @classmethod
    def at(
        cls, spark: SparkSession, location: str, buckets: int | None = None
    ) -> Journal:
        outcomes = stores.outcomes_table(spark, location, buckets)
        table_factories = (
            stores.snapshots_table,
            stores.folds_table,
            stores.archive_table,
        )
        return cls(
            outcomes,
            *(
                factory(spark, location, outcomes.partitioning.buckets)
                for factory in table_factories
            ),
        )

    def recover(self) -> None:
        for table in (self.outcomes, self.snapshots, self.folds, self.archive):
            table.recover()

    def buckets_of(self, requests_df: DataFrame) -> set[str]:
        """Return the buckets that may contain journal data for ``requests_df``."""
        return (
            self.snapshots.partitions_of(requests_df)
            if self.snapshots.partitions()
            else set()
        )

    def unfolded(self, buckets: Collection[str] | None = None) -> DataFrame:
        """Return the processed requests that are not yet compacted and must be included in a replay."""
        processed_df = self.outcomes.read(buckets)
        return (
            folding.ahead(processed_df, self.folds.read(buckets))
            if self.folds.partitions()
            else processed_df
        )

    def starting_points(self, buckets: Collection[str] | None = None) -> DataFrame:
        """Return the snapshots a replay can start from, each with the ``request_count`` compacted into it."""
        if not self.folds.partitions():
            return self.snapshots.read(buckets).withColumn(
                "request_count", lit(None).cast("long")
            )
        return folding.starting_points(
            self.snapshots.read(buckets), self.folds.read(buckets)
        )

    def all_answered(self) -> DataFrame:
        """Return every processed request with its outcome, including compacted requests."""
        return self.unfolded().unionByName(
            folding.filter_compactable_requests(self.archive.read(), self.folds.read())
        )

    def entries(self) -> DataFrame:
        return folding.entries(self.folds.read(), self.unfolded())

    def admit(self, requests_df: DataFrame, buckets: Collection[str]) -> DataFrame:
        """Return the distinct requests that have not been processed yet.

        A late request at or below the compaction watermark can change all later outcomes, so its key's requests are
        restored from the archive and stay uncompacted until the next compaction.
        """
        new_df = anti_join(requests_df, self.outcomes.read(buckets), ["seq"]).distinct()
        if self.folds.partitions().isdisjoint(buckets):
            return new_df
        new_df = stage(
            folding.join_compaction_watermark(new_df, self.folds.read(buckets))
        )
        below_watermark_df = new_df.filter("seq <= folded_to")
        late_df = stage(
            anti_join(
                below_watermark_df,
                self.archive.read_alongside(below_watermark_df),
                ["seq"],
            )
        )
        if late_buckets := self.folds.partitions_of(late_df):
            invalidated_df = stage(
                lookup_join(
                    self.folds.read(late_buckets),
                    late_df.select(*ORDER_KEY).distinct(),
                    ORDER_KEY,
                )
            )
            self.outcomes.upsert(
                folding.filter_compactable_requests(
                    self.archive.read(late_buckets), invalidated_df
                )
            )
            self.folds.delete(invalidated_df)
        return (
            new_df.filter("folded_to IS NULL OR seq > folded_to")
            .unionByName(late_df)
            .select(requests_df.columns)
        )


@dataclass(frozen=True)
class CompactionResult:
    """Counts of requests compacted (``folded``) and retained (``kept``), and of the resulting ``snapshots``."""

    folded: int
    kept: int
    snapshots: int


def compact_journal(
    spark: SparkSession, journal_location: str, cutoff: datetime.datetime
) -> CompactionResult:
    """Compact each order's requests that precede its first one at or after ``cutoff`` into one document snapshot.

    Current and future outcomes and documents are unaffected. Do not run this concurrently with ``apply_requests``.
    """
    journal = Journal.at(spark, journal_location)
    journal.outcomes.require()
    journal.recover()
    with interim_tables(spark) as stager:
        eligible_df, metrics = materialize_with_metrics(
            stager, folding.due(journal.unfolded(), cutoff), count=count("*")
        )
        if metrics["count"]:
            journal.archive.upsert(eligible_df)
            journal.folds.upsert(
                folding.build_compacted_snapshots(
                    eligible_df, journal.starting_points(), stager
                )
            )
        compacted_df = journal.folds.read()
        journal.outcomes.delete(
            stager(
                folding.filter_compactable_requests(
                    journal.outcomes.read(), compacted_df
                ).select("seq", *ORDER_KEY)
            )
        )
        obsolete_df = folding.join_compaction_watermark(
            journal.snapshots.read(), compacted_df
        ).filter(folding.is_obsolete_snapshot())
        journal.snapshots.update(
            obsolete_df,
            lambda df: folding.join_compaction_watermark(df, compacted_df).filter(
                ~folding.is_obsolete_snapshot()
            ),
        )
    result = CompactionResult(
        metrics["count"], journal.outcomes.read().count(), journal.folds.read().count()
    )
    log.info(
        "folded %d requests and kept %d; there are %d snapshots",
        result.folded,
        result.kept,
        result.snapshots,
    )
    return result
