"""Compact an order's old requests into a single snapshot, so that replaying a heavily used document stays cheap.

A *compacted snapshot* holds the document's state, or records that it was not ``found``, after its first
``request_count`` requests. ``after_seq`` is the sequence number of the last of those requests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from waitwatch.functions.dates import timestamp_ntz_literal
from waitwatch.operators.joins import lookup_join
from waitwatch.operators.keyed import latest_per_key, union_by_name, anti_join
from waitwatch.operators.ordered import with_running_aggregates
from waitwatch.plans.order_requests import (
    running_change_count,
    compute_net_effects,
    apply_net_effects,
)
from waitwatch.plans.orders import look_up
from waitwatch.schemas import ORDER_KEY, STORED_ORDERS_SCHEMA
from waitwatch.storage import Stager


def join_compaction_watermark(
    df: DataFrame, compacted_snapshots: DataFrame
) -> DataFrame:
    """Add the watermark ``folded_to``: the last compacted ``seq`` for each row's key, or null if it was never compacted."""
    return lookup_join(
        df,
        compacted_snapshots.select(*ORDER_KEY, col("after_seq").alias("folded_to")),
        ORDER_KEY,
        "left",
    )


def filter_compactable_requests(
    requests: DataFrame, compacted_snapshots: DataFrame
) -> DataFrame:
    """Return the requests at or before their key's compaction watermark."""
    return (
        join_compaction_watermark(requests, compacted_snapshots)
        .filter("seq <= folded_to")
        .select(requests.columns)
    )


def ahead(requests: DataFrame, compacted_snapshots: DataFrame) -> DataFrame:
    """Return the requests after their key's compaction watermark, or whose key has no watermark."""
    return (
        join_compaction_watermark(requests, compacted_snapshots)
        .filter("folded_to IS NULL OR seq > folded_to")
        .select(requests.columns)
    )


def starting_points(snapshots: DataFrame, compacted_snapshots: DataFrame) -> DataFrame:
    """Return the snapshots a replay can start from. A key's compacted snapshot comes first and replaces those it covers."""
    later_snapshots = (
        join_compaction_watermark(snapshots, compacted_snapshots)
        .filter("folded_to IS NULL OR after_seq >= folded_to")
        .drop("folded_to")
    )
    return union_by_name(
        later_snapshots,
        compacted_snapshots.selectExpr("*", "-1L AS answered", "true AS overrides"),
    )


def is_obsolete_snapshot() -> Column:
    """Return whether a snapshot only confirms a state before the watermark. Requires ``join_compaction_watermark``."""
    return expr("NOT overrides AND after_seq < folded_to").eqNullSafe(True)


def due(processed_requests: DataFrame, cutoff: datetime.datetime) -> DataFrame:
    """Return each key's requests before its first one at or after ``cutoff``, excluding those with a null key column."""
    recent_requests = processed_requests.filter(
        col("requested_at") >= timestamp_ntz_literal(cutoff)
    )
    upper_bounds = recent_requests.groupBy(*ORDER_KEY).agg(F.min("seq").alias("stop"))
    with_bounds = lookup_join(
        processed_requests.dropna(subset=ORDER_KEY), upper_bounds, ORDER_KEY, "left"
    )
    return with_bounds.filter("stop IS NULL OR seq < stop").select(
        processed_requests.columns
    )


def build_compacted_snapshots(
    requests: DataFrame, start_snapshots: DataFrame, materialize: Stager
) -> DataFrame:
    """Build each key's compacted snapshot by applying ``requests`` to its ``starting_points``."""
    request_stats = requests.groupBy(*ORDER_KEY).agg(
        F.max("seq").alias("end"), count("*").alias("added")
    )
    candidates = lookup_join(
        start_snapshots.filter("overrides"), request_stats, ORDER_KEY
    ).filter("answered <= 0 OR after_seq < end")
    base_snapshots = materialize(latest_per_key(candidates, ORDER_KEY, "answered"))
    with_change_counts = with_running_aggregates(
        requests.drop("doc"), ORDER_KEY, ["seq"], sums=running_change_count()
    )
    effects = materialize(
        compute_net_effects(
            with_change_counts.withColumn("earlier_outcome", lit(None)), base_snapshots
        )
    )
    base_orders = base_snapshots.filter("found").select(*STORED_ORDERS_SCHEMA.names)
    written_orders = apply_net_effects(base_orders, effects, requests).select(
        *STORED_ORDERS_SCHEMA.names
    )

    previous_counts = start_snapshots.filter(col("request_count").isNotNull()).select(
        *ORDER_KEY, "request_count"
    )
    watermarks = base_snapshots.select(*ORDER_KEY, "end", "added").join(
        previous_counts, ORDER_KEY, "left"
    )
    watermarks = watermarks.selectExpr(
        *ORDER_KEY,
        "end AS after_seq",
        "added + zeroifnull(request_count) AS request_count",
    )
    return look_up(
        watermarks,
        written_orders.unionByName(anti_join(base_orders, effects, ORDER_KEY)),
    )


def entries(compacted_snapshots: DataFrame, requests: DataFrame) -> DataFrame:
    """List the journal: a ``snapshot`` entry summarizing each compacted document, and each uncompacted ``request``."""
    snapshot_entries = compacted_snapshots.selectExpr(
        "after_seq AS seq",
        *ORDER_KEY,
        "'snapshot' AS entry_kind",
        "request_count",
        "found AS present",
        "purchase_order_number",
        "subtotal",
        "array_size(order_items) AS item_count",
        "written_at",
    )
    request_entries = requests.selectExpr(
        "seq", *ORDER_KEY, "'request' AS entry_kind", "1L AS request_count"
    )
    return union_by_name(snapshot_entries, request_entries)
