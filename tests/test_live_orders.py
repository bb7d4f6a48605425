"""Tests for reads of documents with a TTL against a sequential replay of the log. The documents are synthetic."""

from __future__ import annotations

import datetime
import json
import math
import random

from tests.rows import NOON, make_df, order, request
from waitwatch.jobs.journal import compact_journal
from waitwatch.jobs.orders import apply_requests, get_journaled_reads
from waitwatch.operators import graph
from waitwatch.schemas import ORDER_REQUESTS_SCHEMA, ORDERS_SCHEMA
from waitwatch.sources.stores import order_table
from waitwatch.storage import stage

TTLS = [None, -1, 0, 37 * 60, 37 * 60 + 1, 20_000, 2**63 - 1]
STORED_ORDERS = [
    order("acct", f"ord-{number}", ttl=ttl, written_at=NOON)
    for number, ttl in enumerate(TTLS)
]


def simulate_requests(log):
    """Replay the log in order and return the subtotal and write time for each read and each remaining document."""
    store = {
        row["id"]: (row["subtotal"], row["written_at"], row["ttl"])
        for row in STORED_ORDERS
    }
    reads = {}
    for entry in log:
        key, kind, now = entry["id"], entry["request_kind"], entry["requested_at"]
        subtotal, written_at, ttl = store.get(key, (None, None, None))
        if (
            ttl is not None
            and ttl <= (now - written_at).total_seconds()
            or kind == "delete"
        ):
            store.pop(key, None)
        if kind == "put" or (kind == "create" and key not in store):
            doc = json.loads(entry["doc"])
            store[key] = (doc["subtotal"], now, doc["ttl"])
        elif kind == "replace" and key in store:
            store[key] = (subtotal + 1, now, ttl)
        elif kind == "read":
            reads[entry["seq"]] = (key in store, *store.get(key, (None, None))[:2])
    return reads, {key: version[:2] for key, version in store.items()}


def collect_reads_and_documents(orders, journal_path):
    reads = get_journaled_reads(orders.spark, journal_path).collect()
    documents = {
        row.id: (row.subtotal, row.written_at) for row in orders.read().collect()
    }
    return {
        row.seq: (row.found, row.subtotal, row.written_at) for row in reads
    }, documents


def test_reads_and_final_state_match_sequential_replay_with_late_requests(
    spark, tmp_path
):
    rng = random.Random(0)
    kinds = ["put", "delete", "ping", *["create", "replace", "read", "read"] * 2]
    docs = [{"subtotal": 100 * seq, "ttl": rng.choice(TTLS)} for seq in range(160)]
    log = [
        request(seq, rng.choice(kinds), "acct", rng.choice(STORED_ORDERS)["id"], doc)
        for seq, doc in enumerate(docs)
    ]
    log += [
        request(200, "put", "acct", "edge", {"subtotal": 1, "ttl": 37 * 60}),
        request(201, "read", "acct", "edge"),
    ]
    orders = order_table(spark, str(tmp_path / "orders"), buckets=2)
    journal_path = str(tmp_path / "journal")
    orders.append(make_df(spark, ORDERS_SCHEMA, STORED_ORDERS))
    for batch in (log[::3], log):
        apply_requests(
            orders,
            make_df(spark, ORDER_REQUESTS_SCHEMA, batch),
            journal_path,
            expiring=True,
        )
        compact_journal(spark, journal_path, NOON + datetime.timedelta(hours=20))
    assert collect_reads_and_documents(orders, journal_path) == simulate_requests(log)


def test_repeated_expiry_of_hot_key_takes_logarithmic_number_of_passes(
    spark, tmp_path, monkeypatch
):
    rng, staged_dfs = random.Random(0), []
    kinds = rng.choices(["create", "read", "replace"], [6, 3, 1], k=10_000)
    log = [
        request(seq, kind, "acct", "hot", {"subtotal": seq, "ttl": 10})
        for seq, kind in enumerate(kinds)
    ]
    log = [
        entry | {"requested_at": NOON + datetime.timedelta(seconds=6 * entry["seq"])}
        for entry in log
    ]
    orders = order_table(spark, str(tmp_path / "orders"), buckets=2)
    journal_path = str(tmp_path / "journal")
    orders.append(make_df(spark, ORDERS_SCHEMA, STORED_ORDERS))
    monkeypatch.setattr(graph, "stage", lambda df: staged_dfs.append(df) or stage(df))
    counts = apply_requests(
        orders, make_df(spark, ORDER_REQUESTS_SCHEMA, log), journal_path, expiring=True
    )
    assert collect_reads_and_documents(orders, journal_path) == simulate_requests(log)
    assert counts["expired"] > 1000 and len(staged_dfs) <= 2 * math.log2(len(log))
