"""Jobs that ingest observations into the history table. Ids are deterministic, so every job is safe to rerun."""

from __future__ import annotations

import datetime
import logging
import re
import time
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from waitwatch import schemas
from waitwatch.operators.keyed import union_by_name, anti_join
from waitwatch.operators.observed import ObservedCounter, materialize_with_metrics
from waitwatch.operators.ordered import with_row_numbers
from waitwatch.plans import collect as plans
from waitwatch.plans.catalog import select_collector_options
from waitwatch.plans.precedence import WriteMode, settled
from waitwatch.plans.quality import rejects
from waitwatch.sources.datasets import read_parquet
from waitwatch.sources.service import FETCHED, ServiceConfig, fetch_responses
from waitwatch.sources.stores import history_table, rejects_table, responses_table
from waitwatch.storage import Location, stage

log = logging.getLogger(__name__)

# Maps each collector to its log schema and the function that parses its logs into observations.
COLLECTORS = {
    plans.API: (schemas.PAYLOADS_SCHEMA, plans.observations_from_payloads),
    plans.PAGE: (schemas.RESULT_PAGES_SCHEMA, plans.observations_from_pages),
}


@dataclass(frozen=True, order=True)
class RunCount:
    """Option and reject counts for one collector and run date."""

    rundate: datetime.date
    source: str
    options: int
    rejects: int


@dataclass(frozen=True)
class LandedBatch:
    """The ``landed`` rows for the collector ``source``, and the name of the ``log`` that scopes their ``seq``."""

    source: str
    log: str
    landed: DataFrame


def read_options(spark: SparkSession, catalog_location: str) -> DataFrame:
    """Read options from a catalog table or any Parquet dataset with the same columns."""
    return select_collector_options(
        read_parquet(spark, catalog_location, schemas.OPTIONS_SCHEMA)
    )


def resolve_log_name(spark: SparkSession, location: str) -> str:
    """Return the log name for ``location``: its fully qualified path without any run date partition suffix."""
    return re.sub(r"/\w*rundate=.*", "", Location(spark, location).qualified())


def read_landed_batch(
    spark: SparkSession,
    source: str,
    location: str,
    run_date: datetime.date | None = None,
    log_name: str | None = None,
) -> LandedBatch:
    """Read a collector's log, optionally filtered to one run date."""
    schema, _ = COLLECTORS[source]
    df = read_parquet(spark, location, schema)
    if run_date is not None:
        # Also filter on discovered partition columns, such as `response_rundate`, to enable partition pruning.
        for column in (column for column in df.columns if column.endswith("rundate")):
            df = df.filter(col(column) == run_date)
    return LandedBatch(
        source, log_name or resolve_log_name(spark, location), df.select(*schema.names)
    )


def _build_run_counts(counter: ObservedCounter) -> list[RunCount]:
    option_counts = Counter()
    reject_counts = Counter()
    for (is_fresh, day, source, is_reject), row_count in counter.counts().items():
        if is_fresh == "true":
            run_key = datetime.date.fromisoformat(day), source
            option_counts[run_key] += row_count
            reject_counts[run_key] += row_count * (is_reject == "true")
    return sorted(
        RunCount(*run_key, option_counts[run_key], reject_counts[run_key])
        for run_key in option_counts
    )


def upsert_observations(
    spark: SparkSession,
    batches: Sequence[LandedBatch],
    catalog_location: str,
    history_location: str,
    rejects_location: str | None = None,
    intent: WriteMode = WriteMode.REPLAY,
    run_date: datetime.date | None = None,
) -> list[RunCount]:
    """Upsert observations from at most one batch per collector, and refresh the rejects for the affected dates.

    Conflicts are always resolved by ``plans.precedence``. Rows that take precedence are counted during the write,
    and unchanged rows are not rewritten. Pass ``run_date`` if all rows share the same date.
    """
    history = history_table(spark, history_location)
    options_df = read_options(spark, catalog_location)
    history.ensure()
    if run_date is None:
        existing_df = history.read_alongside(
            union_by_name(*(batch.landed for batch in batches))
        )
    else:
        existing_df = history.read([run_date.isoformat()])
    candidates = {
        batch.source: COLLECTORS[batch.source][1](batch.landed, options_df).withColumn(
            "log", lit(batch.log)
        )
        for batch in batches
    }
    counter = ObservedCounter(
        settled(candidates, existing_df, intent),
        "is_fresh",
        "rundate",
        "source",
        plans.is_reject(),
    )
    history.upsert(counter.rows.filter("is_changed"))
    counts = _build_run_counts(counter)
    if rejects_location is not None:
        days = {day for _, day, *_ in counter.counts()} - {None}
        rejects_table(spark, rejects_location).replace_partitions(
            days, rejects(history.read(days))
        )
    for count in counts:
        log.info(
            "%s, %s: %d options, %d rejects",
            count.rundate,
            count.source,
            count.options,
            count.rejects,
        )
    return counts


def ingest_payloads(
    spark: SparkSession,
    run_date: datetime.date,
    service: ServiceConfig,
    catalog_location: str,
    responses_location: str,
    refetch: bool = False,
) -> DataFrame:
    """Fetch and land the raw response for every option, and return the latest per option for ``run_date``.

    Responses are written in batches, so a failure loses only the in-flight batch. Calling this again resumes the
    day's run: only options without a fetched response are requested, and each option keeps one row. ``refetch``
    starts a new run instead and retains the rows of earlier runs. ``seq`` increases monotonically across all rows.
    """
    responses = responses_table(spark, responses_location)
    responses.ensure()
    partitions = [run_date.isoformat()]
    last_run = last_seq = None
    if partitions[0] in responses.partitions():
        last_run, last_seq = (
            responses.read(partitions).agg(F.max("run"), F.max("seq")).first()
        )
    run_id = (last_run or 0) + 1 if refetch or last_run is None else last_run
    completed_df = responses.read(partitions).filter(
        (col("run") == run_id) & (col("status") == FETCHED)
    )
    pending_df = anti_join(
        read_options(spark, catalog_location), completed_df, ["option_id"]
    )

    # Seed from the current time in microseconds so `seq` increases across days without reading their partitions.
    first_seq = max((last_seq or 0) + 1, time.time_ns() // 1000)
    numbered_df = with_row_numbers(
        pending_df.select("option_id", "api_url"), ["option_id"], "seq", first_seq
    )
    requests_df, metrics = materialize_with_metrics(
        stage, service.requests(numbered_df), count=F.count("*")
    )
    batch_size = service.wave_size(spark)
    for start_seq in range(first_seq, first_seq + metrics["count"], batch_size):
        batch_df = requests_df.filter(
            col("seq").between(start_seq, start_seq + batch_size - 1)
        )
        fetched_df = fetch_responses(batch_df, run_date, service).withColumn(
            "run", lit(run_id)
        )
        if run_id == last_run:
            responses.upsert(fetched_df)
        else:
            responses.append(fetched_df, regroup=False)
    return plans.deduplicate_landed(responses.read(partitions))


def daily_run(
    spark: SparkSession,
    run_date: datetime.date,
    service: ServiceConfig,
    catalog_location: str,
    responses_location: str,
    history_location: str,
    rejects_location: str | None = None,
    refetch: bool = False,
) -> list[RunCount]:
    """Fetch and record every option's wait time for ``run_date``. Options with no response are recorded as rejects."""
    ingest_payloads(
        spark, run_date, service, catalog_location, responses_location, refetch
    )
    return collect_landed(
        spark,
        catalog_location,
        history_location,
        responses_location,
        None,
        rejects_location,
        run_date,
    )


def collect_landed(
    spark: SparkSession,
    catalog_location: str,
    history_location: str,
    payloads_location: str | None = None,
    pages_location: str | None = None,
    rejects_location: str | None = None,
    run_date: datetime.date | None = None,
    log: str | None = None,
    intent: WriteMode = WriteMode.REPLAY,
) -> list[RunCount]:
    """Load landed JSON responses, result pages or both. If both cover an option and date, the later fetch is kept.

    The responses may be those landed by ``daily_run``. With a ``run_date``, only that date is replayed: options
    with landed data for it are overwritten, and all other rows are left unchanged.

    Each location is treated as a separate log, and ``seq`` is never compared across logs. If a log is split across
    locations or has been moved, pass the same ``log`` name for all of its parts.
    """
    locations = {plans.API: payloads_location, plans.PAGE: pages_location}
    batches = [
        read_landed_batch(spark, source, path, run_date, log)
        for source, path in locations.items()
        if path is not None
    ]
    if not batches:
        raise ValueError("give a location of payloads, of pages or of both")
    return upsert_observations(
        spark,
        batches,
        catalog_location,
        history_location,
        rejects_location,
        intent,
        run_date,
    )
