"""Replay order requests against documents with TTL expiry, and resolve the result of each read.

Just before each request for its key, a document is removed if its ``ttl`` has elapsed as of that request's time.
All steps are running aggregates and joins, so the requests for a hot key are spread across tasks.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit, struct, when

from waitwatch.functions.dates import seconds_between, timestamp_ntz_literal
from waitwatch.functions.json_values import as_long, get_json_value
from waitwatch.operators.graph import find_reachable_nodes
from waitwatch.operators.joins import lookup_join
from waitwatch.operators.keyed import union_by_name
from waitwatch.operators.ordered import with_running_aggregates
from waitwatch.operators.search import find_first_at_least
from waitwatch.plans import order_requests as plans
from waitwatch.plans.orders import build_order_rows, with_parsed_doc
from waitwatch.schemas import ORDER_KEY
from waitwatch.storage import stage

_TIMELINE_ORDER = ["seq", "answered"]


def _with_versions(processed_requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Union requests and snapshots into one timeline, adding the ``version`` each starts and its write time (``wrote``).

    A version with a null summary (``gist``) means the document does not exist.
    """
    summary = struct(
        "ttl",
        "purchase_order_number",
        "subtotal",
        array_size("order_items").alias("item_count"),
    )
    stored_orders = build_order_rows(
        plans.filter_by_kind(
            processed_requests.filter(col("outcome") == plans.OK), *plans.STORE_KINDS
        )
    )
    request_events = processed_requests.join(
        stored_orders.select(col("applied_seq").alias("seq"), summary.alias("gist")),
        "seq",
        "left",
    )
    snapshot_summary = when(col("found"), summary).alias("gist")
    snapshot_events = snapshots.select(
        *ORDER_KEY,
        col("after_seq").alias("seq"),
        "answered",
        "written_at",
        snapshot_summary,
    )

    def build_event(condition: Column, payload: Column) -> Column:
        return when(
            col("answered").isNotNull() | condition, struct(*_TIMELINE_ORDER, payload)
        )

    return union_by_name(request_events, snapshot_events).withColumns(
        {
            "version": build_event(
                plans.is_write() & ~plans.effect().isin(*plans.MODIFY_KINDS),
                col("gist"),
            ),
            "wrote": build_event(
                plans.is_write(), coalesce("written_at", "requested_at").alias("moment")
            ),
        }
    )


def _build_event_timeline(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Union requests and snapshots into one narrow timeline, with an event ``number`` and counts of preceding events.

    A put, delete or snapshot unconditionally ``resets`` its key, which starts a new ``epoch``. A create also
    ``opens`` a version, but only if no document exists for its key at that point.
    """
    kind = when(col("valid"), col("request_kind"))
    request_events = with_parsed_doc(requests.dropna(subset=ORDER_KEY)).withColumns(
        {
            "ttl": as_long(get_json_value("parsed", "$.ttl")),
            "found": kind != plans.DELETE,
            "kind": kind,
        }
    )
    # As in ``outcomes``, a key's first snapshot also gives its state at all earlier times, during which nothing expires.
    initial_states = snapshots.filter("answered = 0 AND after_seq IS NOT NULL").select(
        *ORDER_KEY, "answered", "found"
    )
    snapshot_events = snapshots.selectExpr(
        *ORDER_KEY, "after_seq AS seq", "answered", "found", "ttl", "written_at"
    )
    event_time = seconds_between(
        timestamp_ntz_literal(datetime.datetime.min),
        coalesce("written_at", "requested_at"),
    )
    is_reset = col("answered").isNotNull() | col("kind").isin(
        plans.PUT, plans.DELETE
    ).eqNullSafe(True)
    event_cols = {
        "moment": event_time,
        "resets": is_reset,
        "opens": is_reset | col("kind").eqNullSafe(plans.CREATE),
    }
    events = union_by_name(request_events, snapshot_events, initial_states).withColumns(
        event_cols
    )

    is_modify = col("kind").isin(*plans.MODIFY_KINDS)
    count_conditions = {
        "number": lit(True),
        "epoch": col("resets"),
        "opener": col("opens"),
        "changes": is_modify,
    }
    return with_running_aggregates(
        events.select(
            *ORDER_KEY, *_TIMELINE_ORDER, "kind", "found", "ttl", *event_cols
        ),
        ORDER_KEY,
        _TIMELINE_ORDER,
        sums={
            name: condition.cast("long") for name, condition in count_conditions.items()
        },
        maxima={"last_change": when(is_modify, struct("seq", "moment"))},
    )


def _compute_expirations(events: DataFrame) -> DataFrame:
    """Compute each candidate version's ``expiry``: the first request in its epoch at which its TTL has elapsed.

    Up to the next modification, this is the first request at or after the version's write time plus ``ttl``. After that,
    it is the first request at least ``ttl`` after the preceding modification. Neither depends on which other versions exist.
    """

    def build_search_rows(df: DataFrame, time_expr: str, gap_expr: str) -> DataFrame:
        common_cols = (*ORDER_KEY, "epoch", "number")
        until_change = df.selectExpr(
            *common_cols,
            "changes AS stretch",
            "number AS place",
            f"{time_expr} AS value",
        )
        after_change = df.selectExpr(
            *common_cols, "-1L AS stretch", "changes AS place", f"{gap_expr} AS value"
        )
        return until_change.union(after_change).dropna()

    requests = events.filter("answered IS NULL")
    versions = events.filter("opens AND found").withColumn(
        "epoch", F.expr("epoch + int(resets)")
    )
    request_points = build_search_rows(
        requests, "moment", "moment - last_change.moment"
    )
    matches = find_first_at_least(
        request_points,
        build_search_rows(versions, "moment + ttl", "ttl"),
        [*ORDER_KEY, "epoch", "stretch"],
    )
    return matches.groupBy(*ORDER_KEY, "number").agg(F.min("found").alias("expiry"))


def outcomes_with_expiry(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute ``order_requests.outcomes``, accounting for the TTL expirations that those outcomes imply.

    An expiration lets a later create succeed, and that document can expire in turn. Each candidate version is therefore
    linked to the first create after it ends. The versions that actually exist are those reachable from a reset, and
    finding them takes a number of passes logarithmic in the chain length.
    """
    events = stage(_build_event_timeline(requests, snapshots))
    expiry_lookup = events.selectExpr(
        *ORDER_KEY, "number AS expiry", "seq AS expired_at", "opener AS next"
    )
    expirations = lookup_join(
        _compute_expirations(events), expiry_lookup, [*ORDER_KEY, "expiry"]
    )
    candidate_versions = events.filter("opens").join(
        expirations, [*ORDER_KEY, "number"], "left"
    )
    successor = F.expr("if(found, next, opener + 1)").alias("next")
    candidate_versions = stage(
        candidate_versions.select(
            *ORDER_KEY, "opener", "resets", "expired_at", successor
        )
    )

    creates = candidate_versions.filter("NOT resets").selectExpr(
        *ORDER_KEY, "opener AS next"
    )
    edges = lookup_join(candidate_versions, creates, [*ORDER_KEY, "next"])
    reachable_versions = find_reachable_nodes(
        candidate_versions.filter("resets"), edges, ORDER_KEY, "opener", "next"
    )
    expiry_flags = (
        candidate_versions.join(reachable_versions, [*ORDER_KEY, "opener"])
        .selectExpr("expired_at AS seq", "true AS due")
        .dropna()
    )
    return plans.outcomes(
        requests.join(stage(expiry_flags), "seq", "left"),
        snapshots,
        col("due").isNotNull(),
    ).drop("due")


def resolve_read_results(
    processed_requests: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return, for each processed read, whether its document was ``found`` and the document's summary as of that read."""
    change_flag = (plans.is_write() & plans.effect().isin(*plans.MODIFY_KINDS)).cast(
        "long"
    )
    timeline = _with_versions(processed_requests, snapshots).drop("doc")
    with_change_counts = with_running_aggregates(
        timeline, ORDER_KEY, _TIMELINE_ORDER, sums={"changes": change_flag}
    )
    latest_state = {
        "version": col("version").withField("changes", col("changes")),
        "wrote": col("wrote"),
    }
    reads = plans.filter_by_kind(
        with_running_aggregates(
            with_change_counts, ORDER_KEY, _TIMELINE_ORDER, maxima=latest_state
        ),
        plans.READ,
    )
    result_exprs = {
        "purchase_order_number": "version.gist.purchase_order_number",
        "subtotal": "version.gist.subtotal + (changes - version.changes)",
        "item_count": "version.gist.item_count",
        "written_at": "wrote.moment",
    }
    is_found = col("outcome") == plans.OK
    result_cols = (
        when(is_found, F.expr(expr)).alias(name) for name, expr in result_exprs.items()
    )
    return reads.select("seq", *ORDER_KEY, is_found.alias("found"), *result_cols)
