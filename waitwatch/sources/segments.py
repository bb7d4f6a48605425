"""A table with file-level copy-on-write: only files containing changed keys are rewritten, whatever the partition size.

Spark can overwrite a directory but not a single file, so each file gets its own subpartition, called a *segment*.
A key-only scan finds the affected files, and dynamic partition overwrite replaces just their segments. Updated rows
stay in their original segment and new keys go to new segments. If a write is interrupted, every key therefore still
appears exactly once, in its old or new version, so no transaction log is needed.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_set,
    concat,
    expr,
    lit,
    spark_partition_id,
    substring_index,
)
from pyspark.sql.types import StringType, StructType

from waitwatch.operators.keyed import union_by_name, anti_join
from waitwatch.operators.observed import materialize_with_metrics
from waitwatch.sources.table import ChangeBatch, Table, run_concurrently
from waitwatch.storage import Location, pin

SEGMENT_COLUMN = "segment"
_COMPACTION_PATH = ".compaction"


def has_unsegmented_files(spark: SparkSession, location: str) -> bool:
    """Return whether a table stores files directly in its partition directories, unlike a ``SegmentedTable``."""
    partition = next(Location(spark, location).names(), None)
    return "=" in (partition or "") and bool(
        Location(spark, f"{location}/{partition}").file_sizes()
    )


def _relative_segment_path() -> Column:
    """Return the ``<partition>/<segment>`` path of a scanned row's file, relative to the table root."""
    return substring_index(substring_index("_metadata.file_path", "/", -3), "/", 2)


@dataclass(frozen=True)
class SegmentedTable(Table):
    """A ``Table`` whose key determines its partition. New segments are roughly Spark's advisory partition size."""

    @property
    def stored_schema(self) -> StructType:
        return super().stored_schema.add(SEGMENT_COLUMN, StringType())

    def recover(self) -> None:
        """Run the base recovery, then complete any interrupted compaction from its staged copy."""
        super().recover()
        for staging_path in self._abandoned(f"{_COMPACTION_PATH}-*"):
            self._restore(staging_path)

    def update(
        self, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the files containing any of ``keys`` by applying ``transform``, which must preserve all columns."""
        self.recover()
        if segment_paths := self._locate(self._described(self._no_rows(), keys))[1]:
            self._rewrite(segment_paths, transform(self._read_folders(segment_paths)))

    def delete_where(self, condition: Column) -> int:
        self.recover()
        if not self.partitions():
            return 0
        to_delete_df = self._scan().filter(condition)
        count, segment_paths = to_delete_df.agg(
            F.count("*"), collect_set(_relative_segment_path())
        ).first()
        if count:
            self._rewrite(
                segment_paths,
                self._read_folders(segment_paths).filter(~condition.eqNullSafe(True)),
            )
        return count

    def replace_partitions(self, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite ``partitions``, staging the new segments first because Spark clears a partition before writing."""
        self.recover()
        with Location(self.spark, self.location).safeguard(
            _COMPACTION_PATH
        ) as staging_path:
            self._writer(df).save(staging_path, self.format, "append")
            self._restore(staging_path)
            self._settle(staging_path)
            written_dirs = set(Location(self.spark, staging_path).names())
        self._empty(
            {
                self._folder_of(value)
                for value in self.partitions().intersection(partitions)
            }
            - written_dirs
        )

    def _restore(self, staging_path: str) -> None:
        schema = StructType(
            [
                field
                for field in self.stored_schema
                if field.name != self.partitioning.name
            ]
        )

        def overwrite_partition(partition_dir: str) -> None:
            df = self.spark.read.load(
                f"{staging_path}/{partition_dir}", self.format, schema
            ).repartition(SEGMENT_COLUMN)
            writer = df.sortWithinPartitions(
                SEGMENT_COLUMN, *self.sort_by
            ).write.partitionBy(SEGMENT_COLUMN)
            options = self.skipping.options | {"partitionOverwriteMode": "static"}
            writer.save(
                f"{self.location}/{partition_dir}", self.format, "overwrite", **options
            )

        run_concurrently(
            overwrite_partition, Location(self.spark, staging_path).names()
        )

    def _locate(self, batch: ChangeBatch) -> tuple[DataFrame | None, list[str]]:
        """Return the segment of each batch key that exists in the table, and the paths of those segments."""
        if not (existing_partitions := self.partitions() & batch.partitions):
            return None, []
        scanned_df = self._scan(existing_partitions).filter(self._narrowing(batch))
        keys_df = scanned_df.select(
            *self.key, SEGMENT_COLUMN, _relative_segment_path().alias("_folder")
        )
        matched_df = keys_df.join(batch.keys, list(self.key), "left_semi")
        key_segments_df, metrics = materialize_with_metrics(
            pin, matched_df, folders=collect_set("_folder")
        )
        return key_segments_df.drop("_folder"), metrics["folders"]

    def _merge(self, batch: ChangeBatch) -> None:
        key_segments_df, segment_paths = self._locate(batch)
        if not segment_paths:
            self._add(batch.rows)
            return
        upserts_df = batch.rows.join(
            broadcast(key_segments_df) if batch.is_small else key_segments_df,
            list(self.key),
            "left",
        )
        self._rewrite(
            segment_paths,
            union_by_name(
                anti_join(self._read_folders(segment_paths), batch.keys, self.key),
                upserts_df,
            ),
        )

    def _units(self, root: str) -> Iterator[str]:
        for partition in super()._units(root):
            yield from (
                f"{partition}/{segment}"
                for segment in Location(self.spark, f"{root}/{partition}").names()
            )

    def _placed(self, df: DataFrame, rebalance: bool) -> tuple[DataFrame, list[str]]:
        """Assign partitions and segments. Rows keep their existing segment; the rest go to a new segment per task."""
        partition_cols = [self.partitioning.name, SEGMENT_COLUMN]
        with_segment_df = (
            df
            if SEGMENT_COLUMN in df.columns
            else df.withColumn(SEGMENT_COLUMN, lit(None).cast("string"))
        )
        partitioned_df = self._conform(with_segment_df, SEGMENT_COLUMN).withColumn(
            partition_cols[0], expr(self.partitioning.rule)
        )
        if rebalance:
            partitioned_df = partitioned_df.hint("rebalance", *partition_cols)
        new_segment_id = concat(lit(f"s{secrets.token_hex(8)}-"), spark_partition_id())
        return (
            partitioned_df.withColumn(
                SEGMENT_COLUMN, coalesce(SEGMENT_COLUMN, new_segment_id)
            ),
            partition_cols,
        )
