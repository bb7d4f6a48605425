"""A partitioned, file-based table that supports upserts and deletes by key.

Parquet has no ``MERGE``, so a change uses Spark's dynamic partition overwrite to rewrite only the
partitions with replaced or deleted rows. New files are committed after every task has finished, so a
failed task or a lost executor leaves the table unchanged. The commit itself is not atomic: use one
writer at a time. If that writer is killed mid-commit, the next one restores the missing partition.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    octet_length,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from waitwatch.operators import keyed
from waitwatch.operators.observed import materialize_with_metrics
from waitwatch.operators.ordered import partition_row_number
from waitwatch.operators.sizing import (
    use_small_splits,
    fractional_task_count,
    num_tasks_for_count,
)
from waitwatch.storage import Location, Stager, pin

BROADCAST_KEY_BYTES = 8 * 1024 * 1024
SMALL_FILE_BYTES = 8 * 1024 * 1024
# Up to this many keys are pushed down as an IN filter, which lets Parquet use its Bloom filters.
SMALL_KEY_SET_THRESHOLD = 200
# Materialized rows are written without a shuffle unless a task would sort more than this multiple of its
# target row count, or there would be fewer than MIN_ROWS_PER_FILE rows per extra output file.
MAX_IN_PLACE_LOADS = 3
MIN_ROWS_PER_FILE = 8192
_ROW_OVERHEAD_BYTES = 48
_MAX_CONCURRENT_JOBS = 8
_SETTLED_MARKER = "_SETTLED"
_APPEND_PATH = ".append"


@dataclass(frozen=True)
class Partitioning:
    """A table's partition spec. ``rule`` is a non-null SQL expression for the partition value.

    All versions of a key must be in one partition, unless ``home`` is set: an expression over the key alone that gives
    its expected partition. The table then tracks which partitions contain strays (rows outside their home partition).
    """

    name: str
    kind: DataType
    rule: str
    home: str | None = None
    buckets: int | None = None

    @classmethod
    def by_date(
        cls, name: str, rule: str | None = None, home: str | None = None
    ) -> Partitioning:
        return cls(name, DateType(), rule or name, home)

    @classmethod
    def by_hash(
        cls, prefix: str, columns: Sequence[str], num_buckets: int
    ) -> Partitioning:
        """Partition by hash. Directory names include the bucket count, so opening with a different count fails."""
        rule = f"pmod(hash({', '.join(columns)}), {num_buckets})"
        return cls(
            f"{prefix}_bucket_of_{num_buckets}",
            IntegerType(),
            rule,
            buckets=num_buckets,
        )


def get_stored_bucket_count(spark: SparkSession, location: str) -> int | None:
    """Return the bucket count of the table at ``location``, or None if it is not hash-partitioned or never had rows."""
    match = re.search(r"_bucket_of_(\d+)=", next(Location(spark, location).names(), ""))
    return int(match[1]) if match else None


def run_concurrently(job: Callable[[str], None], directories: Iterable[str]) -> None:
    """Run a small Spark job for each directory in a thread pool."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        list(pool.map(job, directories))


@dataclass(frozen=True)
class DataSkipping:
    """Data skipping settings that let Parquet prune row groups on read.

    Min/max statistics only help on sorted values, so the ``bloom`` column also gets a Bloom filter for point lookups.
    ``derived`` columns are integers, computed from SQL expressions on every write, that substitute for predicates
    Parquet cannot evaluate. Filters may reference them, but reads do not return them.
    """

    bloom: str | None = None
    derived: Mapping[str, str] = field(default_factory=dict)

    @property
    def options(self) -> dict[str, str]:
        """Bloom filter write options. Parquet tries nine sizes up to 1 MB and keeps the smallest that fits a row group."""
        if self.bloom is None:
            return {}
        settings = {
            f"enabled#{self.bloom}": "true",
            "adaptive.enabled": "true",
            f"candidates.number#{self.bloom}": "9",
        }
        return {
            f"parquet.bloom.filter.{name}": value for name, value in settings.items()
        }


@dataclass(frozen=True)
class RowDistribution:
    """The total row ``count``, the ``largest`` count in one read task, and the ``extra_files`` written if not shuffled."""

    count: int
    largest: int
    extra_files: int


@dataclass(frozen=True)
class ChangeBatch:
    """A materialized change set: the new ``rows``, all affected ``keys``, and their statistics."""

    rows: DataFrame
    keys: DataFrame
    count: int
    row_count: int
    is_small: bool
    key_range: Column
    partitions: set[str]
    homes: set[str]
    strays: set[str]
    spread: RowDistribution | None = None


@dataclass(frozen=True)
class Table:
    """A table at ``location``. Partitions are identified by their value as a string, such as ``2024-05-01``."""

    spark: SparkSession
    location: str
    schema: StructType
    partitioning: Partitioning
    key: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    format: str = "parquet"
    skipping: DataSkipping = DataSkipping()

    @property
    def stored_schema(self) -> StructType:
        """The on-disk schema, with the partition column last."""
        data_fields = [
            column for column in self.schema if column.name != self.partitioning.name
        ]
        derived_fields = [
            StructField(name, LongType()) for name in self.skipping.derived
        ]
        return StructType(
            [
                *data_fields,
                *derived_fields,
                StructField(self.partitioning.name, self.partitioning.kind),
            ]
        )

    def ensure(self) -> bool:
        """Create the table if it does not exist, and return whether it was created. Existing rows are unchanged."""
        table_dir = Location(self.spark, self.location)
        created = not table_dir.exists()
        table_dir.create_folder()
        self.recover()
        return created

    def recover(self) -> None:
        """Restore any directory that a killed writer deleted but did not replace. Only writers should call this.

        Spark marks its staging directory as complete before it swaps partitions in, so the new files are still there.
        An interrupted append may have left untracked stray rows, so in that case the table is scanned for them.
        """
        for staging_dir in self._abandoned(".spark-staging-*"):
            for directory in list(self._units(staging_dir)):
                if not Location(self.spark, f"{self.location}/{directory}").exists():
                    Location(self.spark, f"{staging_dir}/{directory}").move_to(
                        f"{self.location}/{directory}"
                    )
        if self.partitioning.home is not None:
            for _ in self._abandoned(f"{_APPEND_PATH}-*", complete=False):
                self._note_strays(
                    self.partitions_of(self.read().filter(self._is_stray))
                )

    def require(self) -> None:
        """Raise if the table does not exist, so that a mistyped location is not treated as an empty table."""
        if not Location(self.spark, self.location).exists():
            raise FileNotFoundError(f"there is no table at {self.location}")

    def partitions(self) -> set[str]:
        """Return the existing partition values."""
        return {name.partition("=")[2] for name in self._checked_folders()}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return {
            value for (value,) in df.select(self.partition_text).distinct().collect()
        }

    @property
    def partition_text(self) -> Column:
        """A row's partition value, cast to a string."""
        return F.expr(self.partitioning.rule).cast("string")

    def stamps(self) -> dict[str, str]:
        """Return a digest of each partition's file names. Names are never reused, so any write changes the digest."""
        digests = defaultdict(hashlib.sha256)
        for path in sorted(self.read().inputFiles()):
            partition, _, file_name = path.rpartition(f"/{self.partitioning.name}=")[
                2
            ].partition("/")
            digests[partition].update(file_name.encode())
        return {partition: digest.hexdigest() for partition, digest in digests.items()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the files of any others."""
        return self._scan(partitions).select(*self.schema.names)

    def read_alongside(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows in ``df`` map to."""
        return (
            self.read(self.partitions_of(df)) if self.partitions() else self._no_rows()
        )

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Like ``read_alongside``, with a pushdown filter on ``keys_df``. The result may still include other keys."""
        batch = self._described(self._no_rows(), keys_df)
        return self.read(batch.partitions).filter(self._narrowing(batch))

    def append(self, df: DataFrame, regroup: bool = True) -> None:
        """Append rows without checking keys. ``df`` is evaluated once, and missing columns are filled with nulls.

        Pass ``regroup=False`` to skip the shuffle if the input is already roughly clustered by partition, as logs are.
        """
        self.recover()
        self._checked_folders()
        if self.partitioning.home is None:
            self._add(self._conform(df), regroup)
            return
        prepared_df, partition_cols = self._placed(self._conform(df), regroup)
        observation = Observation()
        with Location(self.spark, self.location).safeguard(_APPEND_PATH):
            observed_df = prepared_df.observe(
                observation, self._stray_partitions.alias("strays")
            )
            self._placed_writer(observed_df, partition_cols).save(
                self.location, self.format, "append"
            )
            self._note_strays(observation.get["strays"])

    def load(self, df: DataFrame) -> None:
        """Like ``append``, for input read directly from files. An initial scan determines whether to shuffle."""
        with use_small_splits(df.sparkSession):
            self.append(self._arranged(self._conform(df)), regroup=False)

    def watch(self, df: DataFrame) -> tuple[DataFrame, Callable[[], ChangeBatch]]:
        """Collect batch metrics for ``df``, read from files outside the table, during a scan the caller already runs.

        Returns the DataFrame to scan, which must not be empty, and a function that builds the batch after a full scan.
        A task retried before a shuffle is counted twice, so the batch's sizes are upper bounds.
        Scan under ``use_small_splits``, as the write does, so the same metrics also show whether a shuffle is needed.
        """
        changes_df = self._conform(df).withColumn("_is_row", lit(True))
        observation = Observation()
        numbered_df = changes_df.withColumns(
            {"_task": spark_partition_id(), "_number": partition_row_number()}
        )
        metric_exprs = self._batch_metrics | {
            "tasks": F.max("_task") + 1,
            "largest": F.max("_number"),
            "files": hll_sketch_estimate(
                hll_sketch_agg(xxhash64("_task", F.expr(self.partitioning.rule)))
            ),
        }
        observed_df = numbered_df.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )

        def build_batch() -> ChangeBatch:
            metrics = observation.get
            extra_files = metrics["files"] - metrics["files"] // metrics["tasks"]
            return replace(
                self._batch(changes_df, metrics),
                spread=RowDistribution(
                    metrics["count"], metrics["largest"], extra_files
                ),
            )

        return observed_df.select(*self.schema.names), build_batch

    def upsert(
        self,
        source: DataFrame | ChangeBatch,
        displaced: DataFrame | None = None,
        keep: Stager = pin,
    ) -> int:
        """Insert or fully replace rows from ``source``, which must be unique by key. Insert-only partitions are appended to.

        Existing rows whose keys are in ``displaced`` are also deleted. Both inputs are evaluated once, before any write,
        so they may be expensive, be observed, or read from this table. Returns their combined row count.
        ``keep`` materializes them; for a large change, ``interim_tables`` uses far less storage than ``pin``.
        A batch from ``watch`` is treated as the complete change set, and is read from its source files.
        """
        self.recover()
        self._checked_folders()
        batch = (
            source
            if isinstance(source, ChangeBatch)
            else self._described(source, displaced, keep)
        )
        Location(self.spark, self.location).create_folder()
        if batch.count:
            self._note_strays(batch.strays)
            self._merge(batch)
        return batch.count

    def update(
        self, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions that ``keys_df`` maps to by applying ``transform`` to their rows.

        Every row that ``transform`` returns must belong to one of those partitions.
        """
        self.recover()
        if affected_partitions := self.partitions_of(keys_df):
            self.replace_partitions(
                affected_partitions, transform(self.read(affected_partitions))
            )

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows with the given keys, which must determine their partition. Unmatched keys are ignored."""
        distinct_keys_df = keys_df.select(*self.key).distinct()
        self.update(keys_df, lambda df: keyed.anti_join(df, distinct_keys_df, self.key))

    def delete_where(self, condition: Column) -> int:
        """Delete the rows that match ``condition``, and return the number deleted."""
        self.recover()
        count, affected_partitions = (
            self._scan()
            .filter(condition)
            .agg(F.count("*"), collect_set(self.partition_text))
            .first()
        )
        if count:
            self.replace_partitions(
                affected_partitions,
                self._scan(affected_partitions).filter(~condition.eqNullSafe(True)),
            )
        return count

    def compact(self, small_file_bytes: int = SMALL_FILE_BYTES) -> set[str]:
        """Compact the small files left by appends, and return the rewritten partitions. The data is unchanged.

        A partition is rewritten if it has more files than its total size requires at ``small_file_bytes`` per file.
        """
        self.require()
        self.recover()
        self._checked_folders()
        file_sizes = defaultdict(list)
        for directory in self._units(self.location):
            file_sizes[re.split("[=/]", directory)[1]] += Location(
                self.spark, f"{self.location}/{directory}"
            ).file_sizes()
        fragmented = {
            value
            for value, sizes in file_sizes.items()
            if len(sizes) > sum(sizes) // small_file_bytes + 1
        }
        if fragmented:
            self.replace_partitions(fragmented, self.read(fragmented))
        return fragmented

    def replace_partitions(self, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, and truncate any of ``partitions`` that receive no rows.

        ``df`` may be derived from this table.
        """
        self.recover()
        self._rewrite(
            [
                self._folder_of(value)
                for value in self.partitions().intersection(partitions)
            ],
            df,
        )

    def _checked_folders(self) -> list[str]:
        """List the partition directories. Raises on any other entry, to avoid writing to the wrong location."""
        names = list(Location(self.spark, self.location).names())
        if unexpected := [
            name for name in names if not name.startswith(f"{self.partitioning.name}=")
        ]:
            raise ValueError(
                f"{self.location} is not partitioned by {self.partitioning.name}: it holds {unexpected[0]}"
            )
        return names

    def _units(self, root: str) -> Iterator[str]:
        """List the directories under ``root`` that an overwrite replaces as a unit."""
        return Location(self.spark, root).names()

    def _abandoned(self, pattern: str, complete: bool = True) -> Iterator[str]:
        """Yield interrupted writers' working directories (or only ``complete`` ones), marking each recovered after use."""
        for name in Location(self.spark, self.location).newest_first(pattern):
            working_dir = f"{self.location}/{name}"
            markers = Location(self.spark, working_dir).newest_first("_S*")
            if (
                "_SUCCESS" in markers or not complete
            ) and _SETTLED_MARKER not in markers:
                yield working_dir
                self._settle(working_dir)

    def _settle(self, working_dir: str) -> None:
        Location(self.spark, f"{working_dir}/{_SETTLED_MARKER}").create_folder()

    def _scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, but include all stored columns."""
        existing = self.partitions()
        selected = existing if partitions is None else existing.intersection(partitions)
        if not selected:
            return self._with_derived(self._no_rows())
        if selected == existing:
            return self.spark.read.load(self.location, self.format, self.stored_schema)
        df = self._read_folders(map(self._folder_of, selected))
        return df.filter(col(self.partitioning.name).cast("string").isin(selected))

    def _read_folders(self, directories: Iterable[str]) -> DataFrame:
        paths = [f"{self.location}/{directory}" for directory in sorted(directories)]
        return self.spark.read.load(
            paths, self.format, self.stored_schema, basePath=self.location
        )

    def _described(
        self, df: DataFrame, displaced: DataFrame | None, keep: Stager = pin
    ) -> ChangeBatch:
        """Materialize a change set and collect its metrics in the same job."""
        changes_df = self._conform(df).withColumn("_is_row", lit(True))
        if displaced is not None:
            changes_df = changes_df.union(
                self._conform(displaced).withColumn("_is_row", lit(False))
            )
        return self._batch(
            *materialize_with_metrics(keep, changes_df, **self._batch_metrics)
        )

    @property
    def _batch_metrics(self) -> dict[str, Column]:
        return {
            "count": F.count("*"),
            "row_count": count_if("_is_row"),
            "key_bytes": F.sum(
                octet_length(concat_ws("", *self.key)) + _ROW_OVERHEAD_BYTES
            ),
            "lowest": F.min(self.key[0]),
            "highest": F.max(self.key[0]),
            "partitions": collect_set(self.partition_text),
            "homes": collect_set(self._home_text),
            "strays": self._stray_partitions,
        }

    def _batch(self, changes_df: DataFrame, metrics: Mapping[str, Any]) -> ChangeBatch:
        """Build a ``ChangeBatch`` from the materialized ``changes_df`` and its observed ``metrics``.

        Spark would only detect a small key set after it had started shuffling the existing rows as
        well, so key sets of up to ``BROADCAST_KEY_BYTES`` get an explicit broadcast hint here.
        """
        keys_df = changes_df.select(*self.key)
        is_small = (metrics["key_bytes"] or 0) <= BROADCAST_KEY_BYTES
        return ChangeBatch(
            changes_df.filter("_is_row").drop("_is_row"),
            broadcast(keys_df) if is_small else keys_df,
            metrics["count"],
            metrics["row_count"],
            is_small,
            col(self.key[0]).between(metrics["lowest"], metrics["highest"]),
            *(set(metrics[name]) for name in ("partitions", "homes", "strays")),
        )

    def _narrowing(self, batch: ChangeBatch) -> Column:
        """Build a pushdown predicate that matches all of the batch's keys and lets Parquet skip most files."""
        if self.skipping.bloom is None or batch.count > SMALL_KEY_SET_THRESHOLD:
            return batch.key_range
        values = {row[self.skipping.bloom] for row in batch.keys.collect()} - {None}
        return batch.key_range & col(self.skipping.bloom).isin(values)

    def _merge(self, batch: ChangeBatch) -> None:
        existing_partitions = self.partitions()
        if not (
            matched_partitions := self._partitions_holding(batch, existing_partitions)
        ):
            self._grow(batch.rows, batch.row_count, batch.spread)
            return
        append_only_partitions = (
            existing_partitions & batch.partitions
        ) - matched_partitions
        is_append_only = self.partition_text.isin(append_only_partitions)
        merged_df = keyed.upsert(
            self.read(matched_partitions),
            batch.rows.filter(~is_append_only),
            self.key,
            batch.keys,
        )
        self.replace_partitions(matched_partitions, merged_df)
        if append_only_partitions:
            self._grow(batch.rows.filter(is_append_only), batch.row_count)

    def _partitions_holding(
        self, batch: ChangeBatch, existing_partitions: set[str]
    ) -> set[str]:
        """Find the partitions containing any of the batch's keys. Reads only its home partitions and those with strays."""
        if not (
            candidate_partitions := existing_partitions
            & (batch.homes | set(Location(self.spark, self._stray_notes).names()))
        ):
            return set()
        candidates_df = self.read(candidate_partitions).filter(self._narrowing(batch))
        return self.partitions_of(
            candidates_df.join(batch.keys, list(self.key), "left_semi")
        )

    def _add(self, df: DataFrame, regroup: bool = True) -> None:
        self._writer(df, regroup).save(self.location, self.format, "append")

    def _grow(
        self, df: DataFrame, max_rows: int, distribution: RowDistribution | None = None
    ) -> None:
        """Append a batch's rows. ``max_rows`` is an upper bound on their count; pass ``distribution`` if it is known."""
        if fractional_task_count(max_rows) <= 1:
            self._add(df)
            return
        with use_small_splits(df.sparkSession):
            self._add(self._arranged(df, distribution), regroup=False)

    def _arranged(
        self, df: DataFrame, distribution: RowDistribution | None = None
    ) -> DataFrame:
        """Range-partition the materialized ``df``, unless its tasks can already sort in memory and write few files."""
        distribution = distribution or self._spread_of(df)
        fits_in_memory = (
            fractional_task_count(distribution.largest) <= MAX_IN_PLACE_LOADS
        )
        if (
            fits_in_memory
            and distribution.extra_files <= distribution.count / MIN_ROWS_PER_FILE
        ):
            return df
        range_exprs = dict.fromkeys([self.partitioning.rule, *self.sort_by, *self.key])
        return df.repartitionByRange(
            num_tasks_for_count(self.spark, distribution.count),
            *map(F.expr, range_exprs),
        )

    def _spread_of(self, df: DataFrame) -> RowDistribution:
        per_file_df = df.groupBy(
            spark_partition_id().alias("_task"), F.expr(self.partitioning.rule)
        ).count()
        per_task_df = per_file_df.groupBy("_task").agg(
            F.sum("count").alias("rows"), F.count("*").alias("files")
        )
        num_rows, max_rows, num_files, max_files = per_task_df.agg(
            F.sum("rows"), F.max("rows"), F.sum("files"), F.max("files")
        ).first()
        return (
            RowDistribution(num_rows, max_rows, num_files - max_files)
            if num_rows
            else RowDistribution(0, 0, 0)
        )

    def _rewrite(self, directories: Collection[str], df: DataFrame) -> None:
        """Overwrite the directories that ``df`` maps to, and truncate any of ``directories`` that receive no rows."""
        old_files = {
            directory: self._some_file_of(directory) for directory in directories
        }
        self._writer(df).save(
            self.location, self.format, "overwrite", partitionOverwriteMode="dynamic"
        )
        # Dynamic overwrite skips a directory that receives no rows, leaving its old files in place.
        self._empty(
            [
                directory
                for directory, old_file in old_files.items()
                if old_file is not None and old_file.exists()
            ]
        )

    def _empty(self, directories: Iterable[str]) -> None:
        def truncate(directory: str) -> None:
            empty_df = self._with_derived(self._no_rows()).drop(self.partitioning.name)
            empty_df.write.save(
                f"{self.location}/{directory}", self.format, "overwrite"
            )

        run_concurrently(truncate, directories)

    def _note_strays(self, partitions: Iterable[str]) -> None:
        """Write a marker for each partition that contains, or is about to contain, rows outside their home partition."""
        for partition in partitions:
            Location(self.spark, f"{self._stray_notes}/{partition}").create_folder()

    @property
    def _stray_notes(self) -> str:
        return f"{self.location}/_strays"

    @property
    def _home_text(self) -> Column:
        return F.expr(self.partitioning.home or self.partitioning.rule).cast("string")

    @property
    def _is_stray(self) -> Column:
        return ~self._home_text.eqNullSafe(self.partition_text)

    @property
    def _stray_partitions(self) -> Column:
        return collect_set(when(self._is_stray, self.partition_text))

    def _folder_of(self, partition: str) -> str:
        return f"{self.partitioning.name}={partition}"

    def _some_file_of(self, directory: str) -> Location | None:
        name = next(Location(self.spark, f"{self.location}/{directory}").names(), None)
        return (
            None
            if name is None
            else Location(self.spark, f"{self.location}/{directory}/{name}")
        )

    def _no_rows(self) -> DataFrame:
        return self._conform(self.spark.range(0).select()).limit(0)

    def _conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Cast ``df`` to the table schema, filling missing columns with nulls and retaining ``extra_cols``."""
        input_cols = set(df.columns)
        source_exprs = {
            name: name if name in input_cols else "NULL" for name in self.schema.names
        }
        casts = (
            f"CAST({source_exprs[column.name]} AS {column.dataType.simpleString()}) AS {column.name}"
            for column in self.schema
        )
        return df.selectExpr(*casts, *extra_cols)

    def _with_derived(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in self.skipping.derived.items())
        )

    def _placed(self, df: DataFrame, regroup: bool) -> tuple[DataFrame, list[str]]:
        """Prepare ``df`` for writing, and return it along with the partition column names."""
        partition_col = self.partitioning.name
        prepared_df = self._conform(df).withColumn(
            partition_col, F.expr(self.partitioning.rule)
        )
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        return (
            prepared_df.hint("rebalance", partition_col) if regroup else prepared_df
        ), [partition_col]

    def _writer(self, df: DataFrame, regroup: bool = True) -> DataFrameWriter:
        return self._placed_writer(*self._placed(df, regroup))

    def _placed_writer(
        self, prepared_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrameWriter:
        sorted_df = self._with_derived(prepared_df).sortWithinPartitions(
            *partition_cols, *self.sort_by
        )
        writer = sorted_df.write.partitionBy(*partition_cols).options(
            **self.skipping.options
        )
        if self.format == "parquet":
            writer = writer.option("compression", "zstd")
        # Hadoop commits all finished task output under an application attempt ID, which is normally 0.
        # A random ID stops this write from committing a killed write's leftover output and duplicating rows.
        return writer.option(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
        )
