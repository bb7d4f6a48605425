"""Test bulk operations on the order store. All documents, including the malformed ones, are synthetic."""

from __future__ import annotations

import datetime
import json
import random
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.rows import collect_dicts, files, make_df, order, request
from tests.settings import explain_plan
from waitwatch.jobs import orders as jobs
from waitwatch.schemas import ORDER_REQUESTS_SCHEMA, ORDERS_SCHEMA
from waitwatch.sources.stores import order_table, outcomes_table, quarantine_table
from waitwatch.sources.table import Table

STORED_ORDERS = [
    order("acct-1", "ord-1", 10.0, order_items=[{"product_id": 7}], ttl=60),
    order("acct-1", "ord-2", None),
    order("acct-2", "ord-1", 20.0, ttl=61),
]


@pytest.fixture
def orders(spark, tmp_path):
    table = order_table(spark, str(tmp_path / "orders"))
    table.append(make_df(spark, ORDERS_SCHEMA, STORED_ORDERS))
    return table


def documents(table):
    rows = collect_dicts(table.read())
    by_key = {(row["partition_key"], row["id"]): row for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def state(table):
    return {
        key: (row["subtotal"], row["written_at"])
        for key, row in documents(table).items()
    }


def random_log(length):
    rng = random.Random(length)
    kinds = [
        "create",
        "create",
        "put",
        "read",
        "delete",
        "delete",
        *["replace", "upsert"] * 3,
    ]
    ids = ["ord-1"] * 6 + [f"ord-{i}" for i in range(2, 12)]
    return [
        request(
            seq,
            rng.choice(kinds),
            rng.choice(["acct-1", "acct-2"]),
            rng.choice(ids),
            {"subtotal": seq * 100},
        )
        for seq in range(length)
    ]


def apply_sequentially(log):
    """Apply a log of valid requests one at a time and return the expected store state and outcomes."""
    store = {
        (row["partition_key"], row["id"]): (row["subtotal"], row["written_at"])
        for row in STORED_ORDERS
    }
    outcomes = []
    for entry in log:
        key = (entry["partition_key"], entry["id"])
        kind = entry["request_kind"]
        outcome = "ok"
        if kind == "create" and key in store:
            outcome = "conflict"
        elif kind in ("create", "put"):
            store[key] = (json.loads(entry["doc"])["subtotal"], entry["requested_at"])
        elif key not in store:
            outcome = "not_found"
        elif kind == "delete":
            del store[key]
        elif kind != "read":
            store[key] = (
                None if store[key][0] is None else store[key][0] + 1,
                entry["requested_at"],
            )
        outcomes.append(outcome)
    return store, outcomes


def read_outcomes(spark, journal_path):
    return [
        row.outcome
        for row in outcomes_table(spark, str(journal_path))
        .read()
        .orderBy("seq")
        .collect()
    ]


def test_out_of_order_delivery_matches_sequential_processing(
    spark, orders, tmp_path, as_if_large
):
    log = random_log(300)
    store, outcomes = apply_sequentially(log)
    delivered = random.Random(1).sample(log, len(log))
    for num_applied, num_delivered in ((0, 120), (120, 250), (250, 300), (300, 100)):
        counts = jobs.apply_requests(
            orders,
            make_df(spark, ORDER_REQUESTS_SCHEMA, delivered[:num_delivered] * 2),
            str(tmp_path / "j"),
        )
        received = sorted(delivered[:num_delivered], key=lambda entry: entry["seq"])
        expected = zip(received, apply_sequentially(received)[1])
        assert counts == Counter(
            outcome
            for entry, outcome in expected
            if entry in delivered[num_applied:num_delivered]
        )
    assert state(orders) == store
    assert read_outcomes(spark, tmp_path / "j") == outcomes


def test_recovers_from_crash_between_store_and_outcome_writes(
    spark, orders, tmp_path, monkeypatch
):
    log = random_log(40)
    original_upsert = Table.upsert

    def upsert_then_crash(table, rows, displaced=None):
        original_upsert(table, rows, displaced)
        raise RuntimeError("power cut")

    jobs.apply_requests(
        orders, make_df(spark, ORDER_REQUESTS_SCHEMA, log[::2]), str(tmp_path / "j")
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Table, "upsert", upsert_then_crash)
        jobs.apply_requests(
            orders, make_df(spark, ORDER_REQUESTS_SCHEMA, log), str(tmp_path / "j")
        )
    jobs.apply_requests(
        orders, make_df(spark, ORDER_REQUESTS_SCHEMA, log), str(tmp_path / "j")
    )
    assert (state(orders), read_outcomes(spark, tmp_path / "j")) == apply_sequentially(
        log
    )


def test_late_requests_do_not_restore_expired_document(spark, orders, tmp_path):
    log = [request(4, "put", "acct-1", "ord-1", {"ttl": 1})]
    jobs.apply_requests(
        orders, make_df(spark, ORDER_REQUESTS_SCHEMA, log), str(tmp_path / "j")
    )
    jobs.expire_orders(orders, datetime.datetime(2025, 1, 1))
    log += [request(seq, "replace", "acct-1", "ord-1") for seq in (3, 5)]
    jobs.apply_requests(
        orders, make_df(spark, ORDER_REQUESTS_SCHEMA, log), str(tmp_path / "j")
    )
    assert list(documents(orders)) == [("acct-1", "ord-2")]
    assert read_outcomes(spark, tmp_path / "j") == ["ok", "ok", "not_found"]


def test_replay_is_idempotent_after_journal_loss(spark, orders, tmp_path):
    log = random_log(40)
    for journal in ("lost", "kept"):
        jobs.apply_requests(
            orders, make_df(spark, ORDER_REQUESTS_SCHEMA, log), str(tmp_path / journal)
        )
        assert state(orders) == apply_sequentially(log)[0]


def test_partially_written_journal_does_not_restore_deleted_document(
    spark, orders, tmp_path
):
    log = make_df(
        spark,
        ORDER_REQUESTS_SCHEMA,
        [
            request(1, "create", "acct-9", "ord-9", {}),
            request(2, "delete", "acct-9", "ord-9"),
        ],
    )
    full_outcomes, partial_outcomes = (
        outcomes_table(spark, str(tmp_path / name)) for name in ("whole", "half")
    )
    jobs.apply_requests(orders, log, str(tmp_path / "whole"))
    shutil.copytree(tmp_path / "whole" / "snapshots", tmp_path / "half" / "snapshots")
    partial_outcomes.append(full_outcomes.read().filter("seq = 2"))
    assert jobs.apply_requests(orders, log, str(tmp_path / "half")) == {"ok": 1}
    assert ("acct-9", "ord-9") not in documents(orders)
    assert sorted(partial_outcomes.read().collect()) == sorted(
        full_outcomes.read().collect()
    )


def test_create_appends_full_documents_without_changing_existing_ones(spark, orders):
    before = documents(orders)
    existing_files = files(orders.location)
    doc = {
        "items": [{"product_code": "A-1"}],
        "delivery": {"slot": {"to": 12}},
        "gift": {"wrap": True},
    }
    log = [
        request(seq, "create", "acct-1", order_id, doc)
        for seq, order_id in enumerate(("ord-1", "ord-3", "ord-3", None))
    ]
    outcomes = jobs.create_orders(
        orders, make_df(spark, ORDER_REQUESTS_SCHEMA, log * 2)
    )
    assert [row.outcome for row in outcomes.orderBy("seq").collect()] == [
        "conflict",
        "created",
        "conflict",
        "invalid",
    ]

    after = documents(orders)
    created = after.pop(("acct-1", "ord-3"))
    assert after == before
    assert existing_files < files(orders.location)
    assert created["order_items"][0]["product_code"] == "A-1"
    assert created["delivery"]["slot"]["to"] == 12
    assert json.loads(created["other_fields"]) == {"gift": {"wrap": True}}


def test_put_replaces_entire_document_and_quarantines_invalid_requests_once(
    spark, orders, tmp_path
):
    log = [
        request(seq, "put", "acct-1", "ord-1", doc)
        for seq, doc in enumerate(({"ttl": 1}, {"subtotal": 2}, '{"cut'))
    ]
    quarantine = quarantine_table(spark, str(tmp_path / "quarantine"))
    for _ in range(2):
        jobs.put_orders(
            orders, make_df(spark, ORDER_REQUESTS_SCHEMA, log * 2), quarantine.location
        )
        replaced = documents(orders)["acct-1", "ord-1"]
        assert (replaced["subtotal"], replaced["ttl"], replaced["order_items"]) == (
            2.0,
            None,
            None,
        )
        assert collect_dicts(quarantine.read()) == log[2:]


def test_stale_put_and_delete_are_ignored_and_insert_rewrites_no_files(
    spark, orders, tmp_path
):
    existing_files = files(orders.location)
    for seq in (9, 2):
        put_df = make_df(
            spark,
            ORDER_REQUESTS_SCHEMA,
            [request(seq, "put", "acct-1", "ord-5", {"subtotal": seq})],
        )
        jobs.put_orders(orders, put_df, str(tmp_path / "quarantine"))
    jobs.delete_orders(
        orders,
        make_df(
            spark, ORDER_REQUESTS_SCHEMA, [request(3, "delete", "acct-1", "ord-5")]
        ),
    )
    assert jobs.read_orders(orders, "acct-1", "ord-5").select(
        "subtotal", "applied_seq"
    ).collect() == [(9.0, 9)]
    assert existing_files < files(orders.location)


def test_reading_an_account_prunes_other_buckets(orders):
    result = jobs.read_orders(orders, "acct-1")
    assert sorted(row.id for row in result.collect()) == ["ord-1", "ord-2"]
    assert len(result.inputFiles()) < len(files(orders.location))
    assert "PartitionFilters: [" in explain_plan(result)


def test_modify_preserves_other_fields_and_is_idempotent(spark, orders):
    before = documents(orders)["acct-1", "ord-1"]
    log = [
        request(1, "replace", "acct-1", "ord-1"),
        request(2, "upsert", "acct-1", "ord-1"),
        request(3, "upsert", "acct-1", "ord-9"),
    ]
    for _ in range(2):
        result = jobs.modify_orders(orders, make_df(spark, ORDER_REQUESTS_SCHEMA, log))
        assert [row.seq for row in result.missing.collect()] == [3]
        updated_fields = {
            "subtotal": 12.0,
            "written_at": log[1]["requested_at"],
            "applied_seq": 2,
        }
        assert documents(orders)["acct-1", "ord-1"] == before | updated_fields
        assert len(documents(orders)) == len(STORED_ORDERS)


def test_deleting_all_account_documents_removes_them_from_disk(spark, orders):
    log = [
        request(seq, "delete", "acct-1", order_id)
        for seq, order_id in enumerate(("ord-1", "ord-2", "ord-9", None))
    ]
    missing = jobs.delete_orders(orders, make_df(spark, ORDER_REQUESTS_SCHEMA, log))
    assert sorted(row.seq for row in missing.collect()) == [2, 3]
    accounts_on_disk = [
        account
        for file in files(orders.location)
        for account in pq.read_table(file)["partition_key"].to_pylist()
    ]
    assert accounts_on_disk == ["acct-2"]


def test_expiry_includes_ttl_boundary_and_is_idempotent(orders):
    now = STORED_ORDERS[0]["written_at"] + datetime.timedelta(seconds=60)
    assert jobs.expire_orders(orders, now) == jobs.RetentionResult(kept=2, removed=1)
    remaining_files = files(orders.location)
    assert jobs.expire_orders(orders, now) == jobs.RetentionResult(kept=2, removed=0)
    assert files(orders.location) == remaining_files


def test_flatten_quarantines_non_object_documents(spark, tmp_path):
    log = [
        request(seq, "read", None, None, doc)
        for seq, doc in enumerate(({"id": "a"}, None, "[1]", ""))
    ]
    flattened = jobs.flatten_documents(
        make_df(spark, ORDER_REQUESTS_SCHEMA, log), str(tmp_path)
    )
    assert flattened.select("seq", "id").collect() == [(0, "a")]
    assert (
        collect_dicts(quarantine_table(spark, str(tmp_path)).read().orderBy("seq"))
        == log[2:]
    )
