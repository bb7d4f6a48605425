"""Set-based transformations that apply a request log to the order store.

``create`` inserts a document if its key does not exist and ``put`` writes it unconditionally. ``replace`` and
``upsert`` both read a document, add 1 to its subtotal and write it back, so neither can insert.
``read`` changes nothing and ``delete`` removes the document. Requests take effect in ``seq`` order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from waitwatch.operators.joins import lookup_join
from waitwatch.operators.keyed import latest_per_key, union_by_name
from waitwatch.operators.ordered import with_running_aggregates
from waitwatch.plans.orders import look_up, build_order_rows, with_parsed_doc
from waitwatch.schemas import ORDER_KEY, REQUEST_HEADER_SCHEMA

CREATE = "create"
PUT = "put"
READ = "read"
REPLACE = "replace"
UPSERT = "upsert"
DELETE = "delete"
STORE_KINDS = (CREATE, PUT)
MODIFY_KINDS = (REPLACE, UPSERT)

OK = "ok"
CREATED = "created"
CONFLICT = "conflict"
NOT_FOUND = "not_found"
INVALID = "invalid"
# The request found no document because its TTL had just expired.
EXPIRED = "expired"


def filter_by_kind(requests: DataFrame, *kinds: str) -> DataFrame:
    return requests.filter(col("request_kind").isin(*kinds))


def with_validity(requests: DataFrame) -> DataFrame:
    """Add ``valid``: the request has a non-null key, a known kind and, for a create or put, a JSON object."""
    kind = col("request_kind")
    valid = (
        when(col("partition_key").isNull() | col("id").isNull(), False)
        .when(kind.isin(*STORE_KINDS), col("parsed").isNotNull())
        .when(kind.isin(READ, *MODIFY_KINDS, DELETE), True)
        .otherwise(False)
    )
    return with_parsed_doc(requests).withColumn("valid", valid).drop("parsed")


def headers(requests: DataFrame) -> DataFrame:
    """Return deduplicated request headers with a ``valid`` flag and no document body."""
    return (
        with_validity(requests).select(*REQUEST_HEADER_SCHEMA.names, "valid").distinct()
    )


def extract_order_documents(selected: DataFrame, requests: DataFrame) -> DataFrame:
    """Build order rows from the create and put requests whose ``seq`` is in ``selected``."""
    matched = lookup_join(
        filter_by_kind(requests, *STORE_KINDS), selected.select("seq"), ["seq"]
    )
    return build_order_rows(matched.distinct())


def compute_create_outcomes(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the outcome of each ``create``, ignoring all other request kinds."""
    creates = headers(filter_by_kind(requests, CREATE))
    candidates = union_by_name(
        creates.filter("valid").select(*ORDER_KEY, "seq"),
        orders.select(*ORDER_KEY, lit(True).alias("stored")),
    )
    inserts = (
        candidates.groupBy(*ORDER_KEY)
        .agg(F.min("seq").alias("seq"), F.max("stored").isNull().alias("free"))
        .filter("free")
        .select("seq", "free")
    )
    outcome = (
        when(~col("valid"), INVALID).when(col("free"), CREATED).otherwise(CONFLICT)
    )
    return creates.join(inserts, "seq", "left").select(
        "seq", *ORDER_KEY, outcome.alias("outcome")
    )


def get_latest_puts(puts: DataFrame, orders: DataFrame) -> DataFrame:
    """Return an order row for the latest of the valid ``puts`` per key, unless that put is stale."""
    return build_order_rows(
        with_lookup_status(latest_per_key(puts, ORDER_KEY), orders).filter(
            ~col("stale")
        )
    )


def with_lookup_status(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Add flags for whether each request's document was ``found`` and whether the request is ``stale``.

    A request at or below its document's ``applied_seq`` is stale: it was already applied or arrived late.
    """
    stale = coalesce(col("seq") <= col("applied_seq"), lit(False))
    return (
        look_up(requests, orders.select(*ORDER_KEY, "applied_seq"))
        .withColumn("stale", stale)
        .drop("applied_seq")
    )


def _last_write_aggregates() -> list[Column]:
    return [
        F.max("seq").alias("last_seq"),
        max_by("requested_at", "seq").alias("last_at"),
    ]


def count_changes(modify_requests: DataFrame) -> DataFrame:
    """Count the effective modify requests per document and record the latest. Expects ``with_lookup_status`` output."""
    effective = modify_requests.filter(col("found") & ~col("stale"))
    return effective.groupBy(*ORDER_KEY).agg(
        count("*").alias("changes"), *_last_write_aggregates()
    )


def apply_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``count_changes`` or ``compute_net_effects`` output to ``orders``, leaving unmatched orders unchanged."""
    updates = {
        "subtotal": coalesce(col("subtotal") + col("changes"), "subtotal"),
        "written_at": coalesce("last_at", "written_at"),
        "applied_seq": coalesce("last_seq", "applied_seq"),
    }
    return orders.join(changes, ORDER_KEY, "left").withColumns(updates)


def is_write() -> Column:
    """Return whether a processed request stored, updated or deleted its document."""
    return (col("outcome") == EXPIRED) | (
        (col("outcome") == OK) & (col("request_kind") != READ)
    )


def effect() -> Column:
    """Return the effective write kind of a processed request, treating an expiry as a delete."""
    return when(col("outcome") == EXPIRED, DELETE).otherwise(col("request_kind"))


def running_change_count() -> dict[str, Column]:
    """Define the running sum ``earlier_changes``: the number of prior valid modify requests, regardless of outcome."""
    return {
        "earlier_changes": (
            col("valid") & col("request_kind").isin(*MODIFY_KINDS)
        ).cast("long")
    }


def union_request_history(new_requests: DataFrame, processed: DataFrame) -> DataFrame:
    """Union ``new_requests`` with the ``processed`` requests for the same keys, which carry ``earlier_outcome``."""
    history = lookup_join(
        processed, new_requests.select(*ORDER_KEY).distinct(), ORDER_KEY
    )
    return union_by_name(
        new_requests, history.withColumnRenamed("outcome", "earlier_outcome")
    )


def build_new_snapshots(
    timeline: DataFrame, snapshots: DataFrame, orders: DataFrame
) -> DataFrame:
    """Snapshot the stored state of each key in ``timeline``, unless an interrupted run has already done so.

    ``timeline`` is the output of ``union_request_history``, and ``snapshots`` are the journal's base states. A new
    snapshot sets ``overrides`` if the key is new to the journal, or if the stored version differs from the journal's
    latest because the document has expired or another job has changed it.
    """

    def build_event(
        seq: str, rank: Column, exists: Column, *version_cols: str
    ) -> Column:
        return struct(
            col(seq).alias("seq"),
            rank.alias("rank"),
            when(exists, version(*version_cols)).alias("version"),
        )

    def version(seq: str = "applied_seq", timestamp: str = "written_at") -> Column:
        return struct(col(seq).alias("seq"), col(timestamp).alias("moment"))

    requests = timeline.dropna(subset=ORDER_KEY).withColumnRenamed(
        "earlier_outcome", "outcome"
    )
    write_event = build_event(
        "seq", lit(-1).cast("long"), effect() != DELETE, "seq", "requested_at"
    )
    request_stats = requests.groupBy(*ORDER_KEY).agg(
        count("outcome").alias("answered"),
        F.max(when(col("outcome").isNotNull(), col("seq"))).alias("last_seq"),
        F.max(when(is_write(), write_event)).alias("written"),
    )
    snapshot_stats = snapshots.groupBy(*ORDER_KEY).agg(
        F.max("answered").alias("noted_at"),
        F.max("request_count").alias("folded"),
        F.max(
            when(
                col("overrides"),
                build_event("after_seq", col("answered"), col("found")),
            )
        ).alias("noted"),
    )
    key_stats = request_stats.join(snapshot_stats, ORDER_KEY, "left").withColumn(
        "answered", col("answered") + zeroifnull("folded")
    )
    pending = key_stats.filter(~col("noted_at").eqNullSafe(col("answered")))
    version_matches = greatest("written", "noted")["version"].eqNullSafe(
        when(col("found"), version())
    )
    after_seq = greatest("last_seq", "applied_seq", "noted.seq")
    current = look_up(pending, orders).withColumns(
        {"overrides": col("noted").isNull() | ~version_matches, "after_seq": after_seq}
    )
    value_cols = orders.drop(*ORDER_KEY).columns
    return current.withColumns(
        {name: when(col("overrides"), col(name)) for name in value_cols}
    )


def outcomes(
    requests: DataFrame, snapshots: DataFrame, expires: Column | None = None
) -> DataFrame:
    """Compute each request's outcome as if applied sequentially, without iterating over a key's requests.

    ``requests`` must be deduplicated output of ``with_validity``. A key exists after a valid create or put, even on
    conflict, and is absent after a delete. An outcome therefore depends only on the most recent such request or
    overriding snapshot, which is computed as a running maximum.
    ``earlier_changes`` counts the key's prior modify requests. Where ``expires`` is true, any existing
    document is removed just before the request, and ``expired`` indicates whether there was one.
    """
    kind = col("request_kind")
    valid = col("valid")
    expires = lit(False) if expires is None else expires
    # A key's first snapshot also applies to all requests that precede it.
    snapshot_seqs = array_distinct(
        array("after_seq", when(col("answered") > 0, col("after_seq")))
    )
    snapshot_events = snapshots.select(
        *ORDER_KEY, explode(snapshot_seqs).alias("seq"), "answered", "found"
    )
    exists_after = coalesce(
        "found",
        when(valid & kind.isin(*STORE_KINDS, DELETE), kind != DELETE).when(
            expires, False
        ),
    )
    timeline = with_running_aggregates(
        union_by_name(requests, snapshot_events),
        ORDER_KEY,
        ["seq", "answered"],
        sums=running_change_count(),
        maxima={
            "state": when(
                exists_after.isNotNull(),
                struct("seq", "answered", exists_after.alias("exists")),
            )
        },
    )
    expired = coalesce(col("state.exists") & expires, lit(False))
    exists = col("state.exists") & ~expired
    outcome = (
        when(expired & ~(valid & kind.isin(*STORE_KINDS)), EXPIRED)
        .when(~valid, INVALID)
        .when(kind == CREATE, when(exists, CONFLICT).otherwise(OK))
        .when((kind == PUT) | exists, OK)
        .otherwise(NOT_FOUND)
    )
    outcome_cols = outcome.alias("outcome"), expired.alias("expired"), "earlier_changes"
    return timeline.filter(valid.isNotNull()).select(*requests.columns, *outcome_cols)


def compute_net_effects(processed: DataFrame, base_snapshots: DataFrame) -> DataFrame:
    """For each key written by a new request, return its last successful create, put or delete and the changes since.

    ``processed`` is the output of ``outcomes``. Only requests after a key's snapshot in ``base_snapshots`` count.
    """
    is_modify = col("request_kind").isin(*MODIFY_KINDS)
    last_reset = F.max(
        when(~is_modify, struct("seq", "request_kind", "earlier_changes"))
    )
    total_changes = F.max(col("earlier_changes") + is_modify.cast("long"))
    writes = processed.filter(is_write()).withColumn("request_kind", effect())
    writes = lookup_join(
        writes, base_snapshots.select(*ORDER_KEY, "after_seq"), ORDER_KEY
    )
    effects = (
        writes.filter("after_seq IS NULL OR seq > after_seq")
        .groupBy(*ORDER_KEY)
        .agg(
            last_reset["seq"].alias("seq"),
            last_reset["request_kind"].alias("request_kind"),
            (
                total_changes
                - coalesce(last_reset["earlier_changes"], F.min("earlier_changes"))
            ).alias("changes"),
            *_last_write_aggregates(),
            bool_or(col("earlier_outcome").isNull()).alias("is_due"),
        )
    )
    return effects.filter("is_due").drop("is_due")


def apply_net_effects(
    orders: DataFrame, effects: DataFrame, requests: DataFrame
) -> DataFrame:
    """Apply ``compute_net_effects`` output to ``orders`` and return only the inserted or updated documents.

    A create, put or delete supersedes the previous version.
    """
    new_orders = extract_order_documents(
        filter_by_kind(effects, *STORE_KINDS), requests
    ).withColumn("is_new", lit(True))
    only_modified = col("changes").isNotNull() & col("request_kind").isNull()
    return apply_changes(union_by_name(orders, new_orders), effects).filter(
        col("is_new") | only_modified
    )
