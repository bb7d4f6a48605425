"""Definitions and storage layouts of the tables that the jobs maintain.

Each table type has a distinct partition column name, so a job that is given the wrong location fails
before it writes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from waitwatch import schemas
from waitwatch.plans.orders import EXPIRY_SECOND_SQL
from waitwatch.schemas import ORDER_KEY
from waitwatch.sources.segments import SegmentedTable, has_unsegmented_files
from waitwatch.sources.table import (
    Partitioning,
    DataSkipping,
    Table,
    get_stored_bucket_count,
)

# Used for new tables when the caller gives no bucket count. Aim for buckets of about 1 GB.
DEFAULT_NUM_BUCKETS = 8
CATALOG_NUM_BUCKETS = 4

_REQUEST_MONTH_PARTITIONING = Partitioning.by_date(
    "request_month", "trunc(cast(requested_at as date), 'month')"
)
_DATE_FROM_ID_SQL = (
    "concat_ws('-', substr(id, 1, 4), substr(id, 5, 2), substr(id, 7, 2))"
)


def hash_partitioning(
    spark: SparkSession,
    location: str,
    label: str,
    columns: Sequence[str],
    buckets: int | None,
    default: int = DEFAULT_NUM_BUCKETS,
) -> Partitioning:
    """Partition by a hash of ``columns``. If ``buckets`` is None, an existing table's bucket count is reused."""
    return Partitioning.by_hash(
        label, columns, buckets or get_stored_bucket_count(spark, location) or default
    )


def _resolve_table_class(spark: SparkSession, location: str) -> type[Table]:
    """Return ``SegmentedTable`` for file-level rewrites, or ``Table`` if the existing data is unsegmented."""
    return Table if has_unsegmented_files(spark, location) else SegmentedTable


def catalog_table(
    spark: SparkSession, location: str, buckets: int | None = None
) -> Table:
    """Return the catalog table, with one row per option."""
    partitioning = hash_partitioning(
        spark, location, "option_id", ["option_id"], buckets, CATALOG_NUM_BUCKETS
    )
    return Table(
        spark,
        location,
        schemas.OPTIONS_SCHEMA,
        partitioning,
        key=["option_id"],
        sort_by=["option_id"],
    )


def history_table(spark: SparkSession, location: str) -> Table:
    """Return the history table, with one row per option and run date, partitioned by day and sorted by form.

    An id normally starts with its run date, but imported rows are not guaranteed to follow that convention.
    """
    partitioning = Partitioning.by_date("rundate", home=_DATE_FROM_ID_SQL)
    return Table(
        spark,
        location,
        schemas.HISTORY_SCHEMA,
        partitioning,
        key=["id"],
        sort_by=["form_key"],
    )


def rejects_table(spark: SparkSession, location: str) -> Table:
    """Return the table holding a copy of the history's rejected rows, which is small enough to browse."""
    return Table(
        spark,
        location,
        schemas.COLLECTED_SCHEMA,
        Partitioning.by_date("reject_rundate", "rundate"),
    )


def responses_table(spark: SparkSession, location: str) -> Table:
    """Return the table of raw responses per option, run date and run. Collectors and monitors read it as a log."""
    partitioning = Partitioning.by_date("response_rundate", "rundate")
    return Table(
        spark,
        location,
        schemas.RESPONSES_SCHEMA,
        partitioning,
        key=["option_id", "rundate", "run"],
    )


def payloads_table(spark: SparkSession, location: str) -> Table:
    """Return the table of responses loaded from saved files."""
    partitioning = Partitioning.by_date("payload_rundate", "rundate")
    return Table(
        spark,
        location,
        schemas.PAYLOADS_SCHEMA,
        partitioning,
        key=["option_id", "rundate", "seq"],
    )


def corrupt_records_table(spark: SparkSession, location: str) -> Table:
    """Return the table of distinct dump lines that could not be imported."""
    partitioning = hash_partitioning(spark, location, "line", ["line"], None)
    return Table(
        spark,
        location,
        schemas.build_schema(line=schemas.STRING),
        partitioning,
        key=["line"],
    )


def order_table(
    spark: SparkSession, location: str, buckets: int | None = None
) -> Table:
    """Return the order documents table, bucketed by account and updated with file-level rewrites.

    An account may span several files in its bucket. Bloom filters and statistics allow data skipping by id and expiry.
    """
    partitioning = hash_partitioning(
        spark, location, "partition_key", ["partition_key"], buckets
    )
    skipping = DataSkipping(bloom="id", derived={"expiry_second": EXPIRY_SECOND_SQL})
    table_cls = _resolve_table_class(spark, location)
    return table_cls(
        spark,
        location,
        schemas.STORED_ORDERS_SCHEMA,
        partitioning,
        ORDER_KEY,
        ORDER_KEY,
        skipping=skipping,
    )


def outcomes_table(
    spark: SparkSession, journal_location: str, buckets: int | None = None
) -> Table:
    """Return the journal's table of uncompacted requests and their outcomes, bucketed by document key."""
    location = f"{journal_location}/outcomes"
    partitioning = hash_partitioning(spark, location, "request", ORDER_KEY, buckets)
    return Table(
        spark,
        location,
        schemas.REQUEST_OUTCOMES_SCHEMA,
        partitioning,
        key=["seq"],
        sort_by=["seq"],
    )


def snapshots_table(
    spark: SparkSession, journal_location: str, buckets: int | None = None
) -> Table:
    """Return the journal's table of document snapshots, taken from the store before requests were applied."""
    location = f"{journal_location}/snapshots"
    return Table(
        spark,
        location,
        schemas.SNAPSHOTS_SCHEMA,
        hash_partitioning(spark, location, "snapshot", ORDER_KEY, buckets),
    )


def folds_table(
    spark: SparkSession, journal_location: str, buckets: int | None = None
) -> Table:
    """Return the journal's table of compacted snapshots: each document's state after its compacted requests."""
    location = f"{journal_location}/folds"
    partitioning = hash_partitioning(spark, location, "fold", ORDER_KEY, buckets)
    return SegmentedTable(
        spark,
        location,
        schemas.COMPACTED_SNAPSHOTS_SCHEMA,
        partitioning,
        key=ORDER_KEY,
        sort_by=ORDER_KEY,
    )


def archive_table(
    spark: SparkSession, journal_location: str, buckets: int | None = None
) -> Table:
    """Return the journal's table of compacted requests and their outcomes.

    The table grows without bound, so outcomes revised by a late-arriving request are updated with file-level rewrites.
    """
    location = f"{journal_location}/archive"
    partitioning = hash_partitioning(spark, location, "archived", ORDER_KEY, buckets)
    table_cls = _resolve_table_class(spark, location)
    return table_cls(
        spark,
        location,
        schemas.REQUEST_OUTCOMES_SCHEMA,
        partitioning,
        key=["seq"],
        sort_by=["seq"],
    )


def quarantine_table(spark: SparkSession, location: str) -> Table:
    """Return the table of invalid order requests, stored as received."""
    return Table(
        spark,
        location,
        schemas.ORDER_REQUESTS_SCHEMA,
        _REQUEST_MONTH_PARTITIONING,
        key=["seq"],
        sort_by=["seq"],
    )
