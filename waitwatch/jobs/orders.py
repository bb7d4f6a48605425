"""Jobs that read and bulk-update an order table (see ``sources.stores.order_table``).

``apply_requests`` handles a log containing any mix of request kinds. The other jobs each process one kind
and ignore the rest, which is cheaper when the log contains only that kind.
"""

from __future__ import annotations

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, lit

from waitwatch.jobs.journal import Journal
from waitwatch.operators.keyed import latest_per_key
from waitwatch.operators.observed import ObservedCounter, materialize_with_metrics
from waitwatch.plans import live_orders
from waitwatch.plans import order_requests as plans
from waitwatch.plans import orders as documents
from waitwatch.schemas import ORDER_KEY, ORDER_REQUESTS_SCHEMA
from waitwatch.sources.stores import quarantine_table
from waitwatch.sources.table import Table
from waitwatch.storage import pin, stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModificationResult:
    """The number of ``changes`` per key, the requests whose document is ``missing``, and the ``stale`` requests."""

    changes: DataFrame
    missing: DataFrame
    stale: DataFrame


@dataclass(frozen=True)
class RetentionResult:
    kept: int
    removed: int


def _quarantine(requests: DataFrame, location: str) -> None:
    quarantine_table(requests.sparkSession, location).upsert(requests)


def _split_by_existence(
    requests: DataFrame, orders: Table
) -> tuple[DataFrame, DataFrame]:
    """Split the distinct requests into those whose document exists and those whose document is missing."""
    orders.require()
    orders.recover()
    status_df = plans.with_lookup_status(
        requests.drop("doc").distinct(), orders.read_alongside(requests)
    )
    status_df, metrics = materialize_with_metrics(
        pin, status_df, missing=count_if(~col("found"))
    )
    log.info("%d requests name a missing document", metrics["missing"])
    return status_df.filter("found"), status_df.filter("NOT found").drop(
        "found", "stale"
    )


def read_orders(orders: Table, account: str, order_id: str | None = None) -> DataFrame:
    """Read an account's documents, optionally filtered to one ``order_id``. Only the account's bucket is scanned.

    For a single id, Bloom filters skip nearly all row groups that do not contain it.
    """
    orders.require()
    key_df = orders.spark.range(1, numPartitions=1).select(
        lit(account).alias("partition_key")
    )
    account_orders_df = documents.filter_by_account(
        orders.read_alongside(key_df), account
    )
    return (
        account_orders_df
        if order_id is None
        else account_orders_df.filter(col("id") == order_id)
    )


def look_up_orders(orders: Table, keys_df: DataFrame) -> DataFrame:
    """Join each row of ``keys_df`` to its full document, with a ``found`` flag. Small key sets scan few row groups."""
    orders.require()
    return documents.look_up(
        keys_df, orders.read_near(keys_df.select(*ORDER_KEY).distinct())
    )


def apply_requests(
    orders: Table, requests: DataFrame, journal_location: str, expiring: bool = False
) -> dict[str, int]:
    """Apply the requests that are not yet in the journal, and return their counts by outcome.

    The order table and journaled outcomes end up as if all requests had arrived in ``seq`` order, regardless of
    delivery order. Each key with a new request is replayed from a snapshot of its document, which
    ``journal.compact_journal`` periodically advances. An expiry or a change made by another job is ordered after
    all requests processed so far.
    With ``expiring``, a document whose TTL has elapsed by a request's time is deleted just before that request.

    Snapshots are written first, then the order table, then the outcomes. A replay never starts from partial writes
    that a failed run left in the order table, so the job is safe to retry after a failure at any point.
    """
    journal = Journal.at(orders.spark, journal_location, orders.partitioning.buckets)
    orders.ensure()
    journal.outcomes.ensure()
    journal.recover()
    buckets = journal.buckets_of(requests)
    new_requests_df = plans.with_validity(
        journal.admit(requests.select(*ORDER_REQUESTS_SCHEMA.names), buckets)
    )
    timeline_df, affected_buckets = materialize_with_metrics(
        stage,
        plans.union_request_history(new_requests_df, journal.unfolded(buckets)),
        in_store=collect_set(orders.partition_text),
        in_journal=collect_set(journal.snapshots.partition_text),
    )
    if not affected_buckets["in_journal"]:
        return {}
    existing_df = orders.read(affected_buckets["in_store"])
    journal.snapshots.append(
        plans.build_new_snapshots(
            timeline_df,
            journal.starting_points(affected_buckets["in_journal"]),
            existing_df,
        )
    )

    overrides_df = journal.starting_points(affected_buckets["in_journal"]).filter(
        "overrides"
    )
    overrides_df = overrides_df.join(
        timeline_df.select(*ORDER_KEY).distinct(), ORDER_KEY, "left_semi"
    )
    compute_outcomes = live_orders.outcomes_with_expiry if expiring else plans.outcomes
    counter = ObservedCounter(
        compute_outcomes(timeline_df, overrides_df), "outcome", "earlier_outcome"
    )
    outcomes_df = stage(counter.rows)
    base_snapshots_df = latest_per_key(overrides_df, ORDER_KEY, "answered")
    effects_df = pin(plans.compute_net_effects(outcomes_df, base_snapshots_df))
    orders.upsert(
        plans.apply_net_effects(
            base_snapshots_df.filter("found"), effects_df, outcomes_df
        ),
        displaced=effects_df,
    )

    has_revised_outcomes = any(
        previous not in (None, outcome) for outcome, previous in counter.counts()
    )
    write_outcomes = (
        journal.outcomes.upsert if has_revised_outcomes else journal.outcomes.append
    )
    write_outcomes(outcomes_df.filter("NOT outcome <=> earlier_outcome"))
    counts = {
        outcome: count
        for (outcome, previous), count in counter.counts().items()
        if previous is None
    }
    log.info("requests by outcome: %s", counts)
    return counts


def get_journaled_reads(spark: SparkSession, journal_location: str) -> DataFrame:
    """Return the result of each journaled read, compacted or not, given all requests received so far."""
    journal = Journal.at(spark, journal_location)
    return live_orders.resolve_read_results(
        journal.all_answered(), journal.snapshots.read().filter("overrides")
    )


def create_orders(orders: Table, requests: DataFrame) -> DataFrame:
    """Insert the documents of ``create`` requests whose key does not exist yet, and return every create's outcome."""
    orders.ensure()
    outcomes_df = pin(
        plans.compute_create_outcomes(
            requests,
            orders.read_alongside(plans.filter_by_kind(requests, plans.CREATE)),
        )
    )
    orders.append(
        plans.extract_order_documents(
            outcomes_df.filter(col("outcome") == plans.CREATED), requests
        )
    )
    return outcomes_df


def put_orders(orders: Table, requests: DataFrame, quarantine_location: str) -> None:
    """Upsert the latest valid ``put`` per key, fully replacing any older document, and quarantine invalid puts."""
    orders.ensure()
    puts_df = plans.with_validity(plans.filter_by_kind(requests, plans.PUT))
    puts_df, metrics = materialize_with_metrics(
        pin, puts_df, buckets=collect_set(orders.partition_text)
    )
    orders.upsert(
        plans.get_latest_puts(puts_df.filter("valid"), orders.read(metrics["buckets"]))
    )
    _quarantine(puts_df.filter(~col("valid")).distinct(), quarantine_location)


def modify_orders(orders: Table, requests: DataFrame) -> ModificationResult:
    """Apply the ``replace`` and ``upsert`` requests idempotently.

    Without a journal, a request older than its document's last write is indistinguishable from a duplicate, so it
    is returned as stale. Use ``apply_requests`` if requests can arrive late.
    """
    matched_df, missing_df = _split_by_existence(
        plans.filter_by_kind(requests, *plans.MODIFY_KINDS), orders
    )
    changes_df = plans.count_changes(matched_df)
    orders.update(
        changes_df, lambda existing_df: plans.apply_changes(existing_df, changes_df)
    )
    return ModificationResult(
        changes_df, missing_df, matched_df.filter("stale").drop("found", "stale")
    )


def delete_orders(orders: Table, requests: DataFrame) -> DataFrame:
    """Apply the ``delete`` requests and return those with no document. Documents written after the request are kept."""
    matched_df, missing_df = _split_by_existence(
        plans.filter_by_kind(requests, plans.DELETE), orders
    )
    orders.delete(matched_df.filter(~col("stale")))
    return missing_df


def expire_orders(orders: Table, as_of: datetime.datetime) -> RetentionResult:
    """Delete the documents whose TTL has elapsed at ``as_of``.

    File statistics record the earliest expiry, so only files with an expired document are read and rewritten. The
    remaining documents are counted from the file footers.
    """
    orders.require()
    removed_count = orders.delete_where(
        documents.may_have_expired(as_of) & documents.is_expired(as_of)
    )
    result = RetentionResult(orders.read().count(), removed_count)
    log.info("kept %d documents and removed %d", result.kept, result.removed)
    return result


def flatten_documents(requests: DataFrame, quarantine_location: str) -> DataFrame:
    """Flatten the requests' JSON orders into typed columns. Documents that are not JSON objects are quarantined."""
    parsed_df = pin(documents.parse_documents(requests))
    _quarantine(parsed_df.filter(col("parsed").isNull()), quarantine_location)
    return documents.flatten_parsed_documents(parsed_df)
