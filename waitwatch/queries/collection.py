"""Dry runs of the collectors, and queries exposing each processing stage for API responses and result pages."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get

from waitwatch.functions import dates, durations, labels
from waitwatch.functions.json_values import json_type, get_json_value
from waitwatch.jobs import collect as jobs
from waitwatch.jobs.cycle import LandingLocations, TrackerLocations, run_cycle
from waitwatch.plans import capture, landing
from waitwatch.plans import collect as plans
from waitwatch.schemas import METADATA_COLUMNS, SERIES_KEY
from waitwatch.sources.datasets import (
    read_dataset,
    dataset_location,
    dataset_locations,
    read_datasets,
)
from waitwatch.sources.service import ServiceConfig
from waitwatch.sources.stores import catalog_table, history_table
from waitwatch.sources.table import Table
from waitwatch.storage import create_workspace
from waitwatch.streaming.collect import collect_incrementally

RUN_DATE = datetime.date(2024, 5, 22)
REPLAY_DATE = datetime.date(2024, 4, 29)
FIRST_RUN_AT = datetime.datetime(2024, 5, 11)
PERIOD = (datetime.date(2024, 5, 1), datetime.date(2024, 5, 21))
REFERER = "https://times.agency.example/"


def _create_history_table(spark: SparkSession) -> Table:
    return history_table(spark, create_workspace(spark, "history"))


def _copy_history_table(spark: SparkSession, data_dir: str) -> Table:
    history = _create_history_table(spark)
    history.load(read_dataset(spark, data_dir, "observations"))
    return history


def _build_recorded_service(spark: SparkSession, data_dir: str) -> ServiceConfig:
    return ServiceConfig.recorded(
        REFERER,
        capture.get_replay_responses(read_dataset(spark, data_dir, "request_log")),
    )


def _load_api_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.observations_from_payloads(
        *read_datasets(spark, data_dir, "api_payloads", "form_options")
    )


def _load_page_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.observations_from_pages(
        *read_datasets(spark, data_dir, "result_pages", "form_options")
    )


def payload_ingest(
    spark: SparkSession, data_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Ingest and return the raw response for every option, replaying captured traffic instead of calling the API."""
    service = _build_recorded_service(spark, data_dir)
    catalog = dataset_location(data_dir, "form_options")
    responses = jobs.ingest_payloads(
        spark, run_date, service, catalog, create_workspace(spark, "responses")
    )
    return responses.select("option_id", "rundate", "status", "body")


def daily_run(
    spark: SparkSession, data_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Run the daily job end to end against captured traffic and return the observations written to history."""
    history = _create_history_table(spark)
    jobs.daily_run(
        spark,
        run_date,
        _build_recorded_service(spark, data_dir),
        catalog_location=dataset_location(data_dir, "form_options"),
        responses_location=create_workspace(spark, "responses"),
        history_location=history.location,
        rejects_location=create_workspace(spark, "rejects"),
    )
    return history.read().drop(*METADATA_COLUMNS)


def collect_from_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from all landed JSON responses."""
    history = _create_history_table(spark)
    catalog, payloads = dataset_locations(data_dir, "form_options", "api_payloads")
    jobs.collect_landed(
        spark,
        catalog,
        history.location,
        payloads,
        rejects_location=create_workspace(spark, "rejects"),
    )
    return history.read().drop(*METADATA_COLUMNS)


def collect_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from all landed result pages."""
    history = _create_history_table(spark)
    catalog, pages = dataset_locations(data_dir, "form_options", "result_pages")
    jobs.collect_landed(
        spark,
        catalog,
        history.location,
        pages_location=pages,
        rejects_location=create_workspace(spark, "rejects"),
    )
    return history.read().drop(*METADATA_COLUMNS, *plans.SOURCE_DATES)


def collect_both_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from both collectors, keeping the source of each row."""
    history = _create_history_table(spark)
    catalog, payloads, pages = dataset_locations(
        data_dir, "form_options", "api_payloads", "result_pages"
    )
    jobs.collect_landed(spark, catalog, history.location, payloads, pages)
    return history.read().drop(*(name for name in METADATA_COLUMNS if name != "source"))


def incremental_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed responses into a copy of the stored history and return the result."""
    history = _copy_history_table(spark, data_dir)
    catalog, payloads = dataset_locations(data_dir, "form_options", "api_payloads")
    collect_incrementally(
        spark, catalog, payloads, history.location, create_workspace(spark, "stream")
    )
    return history.read().drop(*METADATA_COLUMNS)


def idempotent_replay(
    spark: SparkSession, data_dir: str, run_date: datetime.date = REPLAY_DATE
) -> DataFrame:
    """Return the history after replaying one run date twice. Replay is idempotent, so this equals a single replay."""
    history = _copy_history_table(spark, data_dir)
    catalog, payloads = dataset_locations(data_dir, "form_options", "api_payloads")
    for _ in range(2):
        jobs.collect_landed(
            spark, catalog, history.location, payloads, run_date=run_date
        )
    return history.read().drop(*METADATA_COLUMNS)


def fetched_day_replay(
    spark: SparkSession, data_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Return the history after backfilling one day from the responses landed by two daily runs, without refetching."""
    catalog = dataset_location(data_dir, "form_options")
    responses = create_workspace(spark, "responses")
    request_log = read_dataset(spark, data_dir, "request_log")
    scratch_history = _create_history_table(spark)
    for captured in (
        request_log.filter(
            col("requested_at") < dates.timestamp_ntz_literal(FIRST_RUN_AT)
        ),
        request_log,
    ):
        service = ServiceConfig.recorded(
            REFERER, capture.get_replay_responses(captured)
        )
        jobs.daily_run(
            spark,
            run_date,
            service,
            catalog,
            responses,
            scratch_history.location,
            refetch=True,
        )
    history = _copy_history_table(spark, data_dir)
    jobs.collect_landed(spark, catalog, history.location, responses, run_date=run_date)
    return history.read().drop(*METADATA_COLUMNS)


def tracker_full_cycle(
    spark: SparkSession, data_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Return the chart lines after a full cycle: catalog refresh, log catch-up, daily collection and export."""
    catalog = catalog_table(spark, create_workspace(spark, "catalog"))
    catalog.append(read_dataset(spark, data_dir, "form_options"))
    responses = create_workspace(spark, "responses")
    charts = create_workspace(spark, "charts")
    tracker = TrackerLocations(
        catalog.location,
        responses,
        _copy_history_table(spark, data_dir).location,
        charts,
    )
    logs = LandingLocations(
        *dataset_locations(
            data_dir, "option_pages", "request_log", "api_payloads", "result_pages"
        )
    )
    return run_cycle(
        spark, run_date, _build_recorded_service(spark, data_dir), logs, tracker
    ).lines


def replay_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows that replaying the landed responses would insert, repair, break or update."""
    # This is a lower bound on the response ids, so filtering on it lets Parquet skip older history.
    min_id = (
        read_dataset(spark, data_dir, "api_payloads")
        .select(labels.observation_id_prefix(F.min("rundate")))
        .scalar()
    )
    stored = read_dataset(spark, data_dir, "observations").filter(col("id") >= min_id)
    return landing.build_change_feed(_load_api_observations(spark, data_dir), stored)


def collector_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the JSON collector's output with the page collector's, per option and day."""
    return landing.reconcile_collectors(
        _load_api_observations(spark, data_dir),
        _load_page_observations(spark, data_dir),
    )


def missing_payloads(
    spark: SparkSession,
    data_dir: str,
    period: tuple[datetime.date, datetime.date] = PERIOD,
) -> DataFrame:
    """Find options with no response on a day of the period, and responses with no matching option."""
    return landing.missing_payloads(
        *read_datasets(spark, data_dir, "form_options", "api_payloads"), *period
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON path and type in the landed responses, with when it was first and last seen."""
    return landing.summarize_schema_drift(read_dataset(spark, data_dir, "api_payloads"))


def payload_all_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every range entry of every subtype. The collector keeps only one per response."""
    return landing.extract_all_ranges(read_dataset(spark, data_dir, "api_payloads"))


def html_result_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible result text from every landed page."""
    return plans.extract_result_text(
        read_dataset(spark, data_dir, "result_pages").drop("fetched_at").distinct()
    )


def option_payload_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate responses to one per catalog option and run date, and join the option's labels."""
    latest = plans.deduplicate_landed(
        read_dataset(spark, data_dir, "api_payloads").drop("fetched_at")
    )
    labelled = plans.join_option_labels(
        latest, read_dataset(spark, data_dir, "form_options")
    )
    return labelled.select("option_id", "rundate", "seq", *SERIES_KEY, "body")


def observation_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the history id for each landed option and run date."""
    landed_keys = (
        read_dataset(spark, data_dir, "api_payloads")
        .select("option_id", "rundate")
        .distinct()
    )
    return landed_keys.withColumn("id", labels.observation_id())


def payload_subtype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each landed response has a subtype, and extract the first subtype's two source dates."""
    subtypes = plans.extract_published_fields(
        read_dataset(spark, data_dir, "api_payloads").select("seq", "body").distinct()
    )
    date_columns = (
        get_json_value("subtype", f"$.{name}").cast("string").alias(name)
        for name in plans.SOURCE_DATES
    )
    return subtypes.select(
        "seq", col("subtype").isNotNull().alias("has_subtype"), *date_columns
    )


def range_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON type, amount and unit of each landed response's published value, before any rules apply."""
    fields = plans.extract_published_fields(
        read_dataset(spark, data_dir, "api_payloads").select("seq", "body").distinct()
    )
    value = col("value")
    return fields.select(
        "seq",
        json_type(value).alias("value_type"),
        landing.parse_amount(value).alias("amount"),
        col("unit").cast("string"),
    )


def to_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the collectors' unit conversion to every range entry in the landed responses."""
    return landing.convert_ranges(read_dataset(spark, data_dir, "api_payloads"))


def duration_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the result text of every page."""
    return html_result_text(spark, data_dir).select(
        "seq", durations.tokenize_duration("result_text").alias("tokens")
    )


def is_numeric_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages by the first token of their result text, and flag whether each token is numeric."""
    token_counts = (
        duration_tokens(spark, data_dir)
        .groupBy(get("tokens", 0).alias("token"))
        .agg(count("*").alias("pages"))
    )
    return token_counts.withColumn(
        "is_numeric", durations.is_numeric_token(col("token"))
    )


def observation_from_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the JSON collector would write, each with its source response."""
    return _load_api_observations(spark, data_dir)


def observation_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that the page collector would write, each with its source page."""
    return _load_page_observations(spark, data_dir)
