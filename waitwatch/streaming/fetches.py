"""Streaming monitors for the collector: hourly health, retry bursts, and fallback pages for failed fetches."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lag, lit, sequence

from waitwatch.functions.dates import hour_start, time_bucket
from waitwatch.operators.joins import fan_out_join
from waitwatch.schemas import (
    DATE,
    BOOLEAN,
    LANDED_SCHEMA,
    TIMESTAMP_NTZ,
    PAYLOADS_SCHEMA,
    RESULT_PAGES_SCHEMA,
    LONG,
    build_schema,
)
from waitwatch.sources.datasets import stream_parquet
from waitwatch.sources.table import Partitioning, Table
from waitwatch.streaming.batches import maintain_materialized_view

BURST_GAP = datetime.timedelta(seconds=300)
BURST_MIN_FETCHES = 3
FALLBACK_WINDOW = datetime.timedelta(hours=6)

_FETCH_EVENTS_SCHEMA = build_schema(LANDED_SCHEMA, failed=BOOLEAN)
_HOURLY_STATS_SCHEMA = build_schema(
    hour_start=TIMESTAMP_NTZ, responses=LONG, failed=LONG, replays=LONG
)
_SESSIONS_SCHEMA = build_schema(
    option_id=LONG,
    first_at=TIMESTAMP_NTZ,
    last_at=TIMESTAMP_NTZ,
    fetches=LONG,
    failed=LONG,
)
_CANDIDATES_SCHEMA = build_schema(LANDED_SCHEMA, is_page=BOOLEAN)
_MATCHES_SCHEMA = build_schema(
    api_seq=LONG, page_seq=LONG, option_id=LONG, rundate=DATE
)


def _daily_partitioning(timestamp_col: str) -> Partitioning:
    return Partitioning.by_date("fetch_day", f"cast({timestamp_col} as date)")


def _read_fetch_stream(
    spark: SparkSession, payloads_location: str, files_per_batch: int | None
) -> DataFrame:
    payloads = stream_parquet(
        spark, payloads_location, PAYLOADS_SCHEMA, files_per_batch
    )
    return payloads.select(*LANDED_SCHEMA.names, col("body").isNull().alias("failed"))


def hourly_health(fetches: DataFrame) -> DataFrame:
    """Count responses, failed fetches (null body), and replays of an earlier run date per clock hour."""
    fetched_at = col("fetched_at")
    return (
        fetches.distinct()
        .groupBy(hour_start(fetched_at).alias("hour_start"))
        .agg(
            count("*").alias("responses"),
            count_if("failed").alias("failed"),
            count_if(fetched_at.cast("date") > col("rundate")).alias("replays"),
        )
    )


def watch_fetch_health(
    spark: SparkSession,
    payloads_location: str,
    state_location: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally materialize ``hourly_health`` in the table ``<state_location>/hours`` and return it."""
    events_table = Table(
        spark,
        f"{state_location}/fetches",
        _FETCH_EVENTS_SCHEMA,
        _daily_partitioning("fetched_at"),
    )
    hourly_stats_table = Table(
        spark,
        f"{state_location}/hours",
        _HOURLY_STATS_SCHEMA,
        _daily_partitioning("hour_start"),
    )
    maintain_materialized_view(
        _read_fetch_stream(spark, payloads_location, files_per_batch),
        state_location,
        events_table,
        hourly_stats_table,
        hourly_health,
    )
    return hourly_stats_table.read()


def _aggregate_sessions(sessions: DataFrame, *group_cols: Column | str) -> DataFrame:
    aggregated = sessions.groupBy("option_id", *group_cols).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("fetches").alias("fetches"),
        F.sum("failed").alias("failed"),
    )
    return aggregated.select(*_SESSIONS_SCHEMA.names)


def _merge_adjacent_sessions(sessions: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge each option's consecutive sessions that are at most ``BURST_GAP`` apart."""
    window_spec = Window.partitionBy("option_id", *partition_cols).orderBy("first_at")
    with_gap_flag = sessions.withColumn(
        "apart", col("first_at") > lag("last_at").over(window_spec) + lit(BURST_GAP)
    )
    return _aggregate_sessions(
        with_gap_flag.withColumn("run", count_if("apart").over(window_spec)),
        *partition_cols,
        "run",
    )


def daily_runs(fetches: DataFrame) -> DataFrame:
    """Sessionize each option's fetches with an inactivity gap of ``BURST_GAP``, splitting sessions at midnight.

    Fetches in the same ``BURST_GAP``-wide time bucket always share a session, so they are pre-aggregated.
    This limits each window partition to a few hundred rows, regardless of how often an option is polled.
    """
    fetched_at = col("fetched_at")
    single_fetch_sessions = fetches.distinct().withColumns(
        {
            "first_at": fetched_at,
            "last_at": fetched_at,
            "fetches": lit(1),
            "failed": col("failed").cast("int"),
        }
    )
    bucket_sessions = _aggregate_sessions(
        single_fetch_sessions,
        fetched_at.cast("date"),
        time_bucket(fetched_at, BURST_GAP),
    )
    return _merge_adjacent_sessions(
        bucket_sessions.withColumn("day", col("first_at").cast("date")), "day"
    )


def detect_bursts(sessions: DataFrame) -> DataFrame:
    """Merge ``daily_runs`` sessions split at midnight and return all with at least ``BURST_MIN_FETCHES`` fetches."""
    first_at = col("first_at")
    last_at = col("last_at")
    gap = lit(BURST_GAP)
    near_midnight = (first_at - gap).cast("date") != (last_at + gap).cast("date")
    merged_sessions = sessions.filter(~near_midnight).unionByName(
        _merge_adjacent_sessions(sessions.filter(near_midnight))
    )
    return merged_sessions.filter(col("fetches") >= BURST_MIN_FETCHES)


def watch_retry_bursts(
    spark: SparkSession,
    payloads_location: str,
    state_location: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally materialize ``daily_runs`` in the table ``<state_location>/runs`` and return the bursts so far."""
    events_table = Table(
        spark,
        f"{state_location}/fetches",
        _FETCH_EVENTS_SCHEMA,
        _daily_partitioning("fetched_at"),
    )
    sessions_table = Table(
        spark,
        f"{state_location}/runs",
        _SESSIONS_SCHEMA,
        _daily_partitioning("first_at"),
    )
    maintain_materialized_view(
        _read_fetch_stream(spark, payloads_location, files_per_batch),
        state_location,
        events_table,
        sessions_table,
        daily_runs,
    )
    return detect_bursts(sessions_table.read())


def fallback_matches(candidates: DataFrame) -> DataFrame:
    """Left join failed fetches to result pages with the same option and run date within ``FALLBACK_WINDOW``.

    Each page is replicated only to its own and adjacent time buckets, so the range condition discards few pairs.
    """
    fetched_at = col("fetched_at")
    bucket = col("slot")
    tolerance = lit(FALLBACK_WINDOW)
    join_keys = ["option_id", "rundate"]
    bucketed = candidates.distinct().withColumn(
        "slot", time_bucket(fetched_at, FALLBACK_WINDOW)
    )
    failures = bucketed.filter(~col("is_page")).select(
        *join_keys, bucket, col("seq").alias("api_seq"), fetched_at.alias("failed_at")
    )
    pages = bucketed.filter("is_page").select(
        *join_keys,
        explode(sequence(bucket - 1, bucket + 1)).alias("slot"),
        col("seq").alias("page_seq"),
        fetched_at,
    )
    within_window = col("failed_at").between(
        fetched_at - tolerance, fetched_at + tolerance
    )
    return fan_out_join(
        failures, pages, [*join_keys, "slot"], "api_seq", "left", within_window
    ).select(*_MATCHES_SCHEMA.names)


def watch_fallbacks(
    spark: SparkSession,
    payloads_location: str,
    pages_location: str,
    state_location: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally materialize ``fallback_matches`` in the table ``<state_location>/matches`` and return it.

    An unmatched failure is written immediately with a null ``page_seq``; that row is replaced if a match arrives later.
    """
    failures = stream_parquet(
        spark, payloads_location, PAYLOADS_SCHEMA, files_per_batch
    ).filter(col("body").isNull())
    pages = stream_parquet(
        spark, pages_location, RESULT_PAGES_SCHEMA, files_per_batch
    ).filter(col("html").isNotNull())
    candidates = failures.select(
        *LANDED_SCHEMA.names, lit(False).alias("is_page")
    ).unionByName(pages.select(*LANDED_SCHEMA.names, lit(True).alias("is_page")))
    candidates_table = Table(
        spark,
        f"{state_location}/candidates",
        _CANDIDATES_SCHEMA,
        Partitioning.by_date("rundate"),
    )
    matches_table = Table(
        spark,
        f"{state_location}/matches",
        _MATCHES_SCHEMA,
        Partitioning.by_date("rundate"),
    )
    maintain_materialized_view(
        candidates, state_location, candidates_table, matches_table, fallback_matches
    )
    return matches_table.read()
