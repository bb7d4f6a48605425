"""Idempotent jobs that import externally collected data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, struct, trim, when

from waitwatch.functions.labels import observation_id
from waitwatch.jobs.collect import (
    LandedBatch,
    resolve_log_name,
    read_options,
    upsert_observations,
)
from waitwatch.operators.joins import lookup_join
from waitwatch.operators.keyed import latest_per_key, union_by_name, anti_join
from waitwatch.operators.observed import ObservedCounter, materialize_with_metrics
from waitwatch.operators.sizing import use_small_splits
from waitwatch.plans.collect import API, is_reject
from waitwatch.plans.dumps import dumped_observations, dumped_options
from waitwatch.plans.precedence import WriteMode
from waitwatch.sources.saved_responses import (
    to_payloads,
    has_valid_file_name,
    read_saved_responses,
)
from waitwatch.sources.stores import (
    catalog_table,
    history_table,
    payloads_table,
    corrupt_records_table,
)
from waitwatch.sources.table import Table
from waitwatch.storage import Stager, interim_tables, stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImportCounts:
    read: int
    imported: int
    set_aside: int


def _deduplicate_by_key(
    df: DataFrame, key_columns: Sequence[str], duplicate_keys_df: DataFrame
) -> DataFrame:
    """Keep the maximum row per key in the materialized ``df``. Keys must be non-null; only duplicates are compared."""
    max_rows_df = latest_per_key(
        lookup_join(df, duplicate_keys_df, key_columns, "left_semi"),
        key_columns,
        struct(*df.columns),
    )
    return union_by_name(
        lookup_join(df, duplicate_keys_df, key_columns, "left_anti"), max_rows_df
    )


def _deduplicate_and_upsert(
    df: DataFrame, row_count: int, table: Table, stager: Stager
) -> int:
    """Upsert the maximum row per key from the materialized ``df``, and return the number of distinct keys.

    The duplicate check also collects batch statistics, so the rows need not be staged again if all keys are unique.
    """
    if not row_count:
        return table.upsert(df, keep=stager)
    observed_df, get_batch = table.watch(df)
    key_counter = ObservedCounter(observed_df.groupBy(*table.key).count())
    duplicate_keys_df = stager(key_counter.rows.filter("count > 1").drop("count"))
    distinct_count = key_counter.counts().total()
    table.upsert(
        (
            get_batch()
            if distinct_count == row_count
            else _deduplicate_by_key(df, table.key, duplicate_keys_df)
        ),
        keep=stager,
    )
    return distinct_count


def _import_dump(
    dump_location: str,
    parse: Callable[[DataFrame], DataFrame],
    table: Table,
    corrupt_records_location: str,
) -> ImportCounts:
    """Parse a dump and upsert it into ``table``. Dumps are unordered, so the maximum row is kept for duplicate keys."""
    spark = table.spark
    is_readable = col("readable")
    table.ensure()
    lines_df = (
        spark.read.text(dump_location)
        .select(col("value").alias("line"))
        .filter(trim("line") != "")
    )
    with use_small_splits(spark), interim_tables(spark) as stager:
        parsed_df = parse(lines_df).withColumn("line", when(~is_readable, col("line")))
        documents_df, metrics = materialize_with_metrics(
            stager, parsed_df, read=F.count("*"), set_aside=count_if(~is_readable)
        )
        if metrics["set_aside"]:
            corrupt_records_table(spark, corrupt_records_location).upsert(
                documents_df.filter(~is_readable).select("line").distinct()
            )
        valid_df = documents_df.filter(is_readable).drop("line", "readable")
        imported_count = _deduplicate_and_upsert(
            valid_df, metrics["read"] - metrics["set_aside"], table, stager
        )
    counts = ImportCounts(imported=imported_count, **metrics)
    log.info(
        "read %d documents, imported %d and set %d aside",
        counts.read,
        counts.imported,
        counts.set_aside,
    )
    return counts


def import_history_dump(
    spark: SparkSession,
    dump_location: str,
    history_location: str,
    corrupt_records_location: str,
) -> ImportCounts:
    """Upsert a JSON Lines dump of observations into the history table. Corrupt records are quarantined."""
    return _import_dump(
        dump_location,
        dumped_observations,
        history_table(spark, history_location),
        corrupt_records_location,
    )


def import_catalog_dump(
    spark: SparkSession,
    dump_location: str,
    catalog_location: str,
    corrupt_records_location: str,
    buckets: int | None = None,
) -> ImportCounts:
    """Like ``import_history_dump``, but for options. Option ids are preserved so the history's ids still match."""
    catalog = catalog_table(spark, catalog_location, buckets)
    return _import_dump(
        dump_location, dumped_options, catalog, corrupt_records_location
    )


def collect_saved(
    spark: SparkSession,
    saved_location: str,
    catalog_location: str,
    payloads_location: str,
    history_location: str,
    rejects_location: str | None = None,
) -> DataFrame:
    """Land a directory of saved responses as a payload log, upsert the observations, and return each file's outcome.

    ``outcome`` is ``misnamed``, ``unknown_option``, ``superseded`` (by a later response), ``rejected`` or
    ``recorded``; the last two are read back from the history table. The files overwrite rows from any other log.
    Directories whose files are numbered independently each need their own ``payloads_location``.
    """
    payloads = payloads_table(spark, payloads_location)
    log_name = resolve_log_name(spark, payloads_location)
    files_df = read_saved_responses(spark, saved_location)
    files_df, metrics = materialize_with_metrics(
        stage, files_df, days=collect_set(payloads.partition_text)
    )
    payloads.append(
        anti_join(to_payloads(files_df), payloads.read(metrics["days"]), payloads.key)
    )
    affected_keys_df = files_df.select("option_id", "rundate").distinct()
    batch = LandedBatch(
        API,
        log_name,
        lookup_join(
            payloads.read(metrics["days"]), affected_keys_df, affected_keys_df.columns
        ),
    )
    upsert_observations(
        spark,
        [batch],
        catalog_location,
        history_location,
        rejects_location,
        WriteMode.REPAIR,
    )

    written_df = (
        history_table(spark, history_location)
        .read(metrics["days"])
        .filter(col("log") == log_name)
    )
    results_df = written_df.select(
        "id", "seq", "time_val", "time_units", is_reject().alias("rejected")
    )
    known_options_df = read_options(spark, catalog_location).select(
        "option_id", lit(True).alias("known")
    )
    outcome = (
        when(~has_valid_file_name(), "misnamed")
        .when(col("known").isNull(), "unknown_option")
        .when(col("rejected").isNull(), "superseded")
        .when(col("rejected"), "rejected")
        .otherwise("recorded")
    )
    files_with_id_df = lookup_join(
        files_df, known_options_df, ["option_id"], "left"
    ).withColumn("id", observation_id())
    joined_df = files_with_id_df.join(results_df, ["id", "seq"], "left")
    counter = ObservedCounter(
        joined_df.select(
            *files_df.columns, outcome.alias("outcome"), "time_val", "time_units"
        ),
        "outcome",
    )
    report_df = stage(counter.rows)
    log.info(
        "files by outcome: %s",
        {outcome: count for (outcome,), count in counter.counts().items()},
    )
    return report_df
