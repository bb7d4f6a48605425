"""Tests that journal compaction preserves request outcomes and order documents. The requests are synthetic."""

from __future__ import annotations

import datetime

import pytest

from tests.rows import NOON, collect_dicts, files, make_df, request
from tests.test_order_jobs import STORED_ORDERS, apply_sequentially, random_log, state
from waitwatch.jobs.journal import CompactionResult, Journal, compact_journal
from waitwatch.jobs.orders import apply_requests, expire_orders
from waitwatch.schemas import ORDER_REQUESTS_SCHEMA, ORDERS_SCHEMA
from waitwatch.sources.stores import order_table
from waitwatch.sources.table import Table


def at(minute):
    return NOON + datetime.timedelta(minutes=minute)


def with_request_times(log):
    return [entry | {"requested_at": at(entry["seq"])} for entry in log]


class OrderStoreHarness:
    def __init__(self, spark, base_dir):
        self.spark = spark
        self.location = str(base_dir / "journal")
        self.orders = order_table(spark, str(base_dir / "orders"), buckets=2)
        self.orders.append(make_df(spark, ORDERS_SCHEMA, STORED_ORDERS))
        self.journal = Journal.at(spark, self.location, buckets=2)

    def apply(self, log):
        return apply_requests(
            self.orders, make_df(self.spark, ORDER_REQUESTS_SCHEMA, log), self.location
        )

    def compact(self, cutoff_minute):
        return compact_journal(self.spark, self.location, at(cutoff_minute))

    def outcome(self):
        return state(self.orders), [
            row.outcome for row in self.journal.all_answered().orderBy("seq").collect()
        ]


@pytest.fixture
def shop(spark, tmp_path):
    return OrderStoreHarness(spark, tmp_path)


def test_new_requests_resume_from_snapshot_without_reading_archive(shop):
    log = with_request_times(
        [request(seq, "replace", "acct-1", "ord-1") for seq in range(60)]
    )
    shop.apply([*log[:50], *with_request_times([request(-1, "read", None, "ord-1")])])
    assert shop.compact(45) == CompactionResult(folded=45, kept=6, snapshots=1)
    (snapshot,) = collect_dicts(shop.journal.folds.read())
    assert (
        snapshot["subtotal"],
        snapshot["ttl"],
        snapshot["order_items"][0]["product_id"],
    ) == (55.0, 60, 7)

    for file in files(shop.journal.archive.location):
        file.write_bytes(b"made-up bytes that no reader accepts")
    assert shop.apply(log[48:]) == {"ok": 10}
    assert state(shop.orders) == apply_sequentially(log)[0]


def test_duplicate_and_late_requests_match_sequential_replay(shop):
    log = with_request_times(random_log(200))
    shop.apply([entry for entry in log[:150] if entry["seq"] % 20 != 7])
    shop.compact(60)
    shop.compact(120)
    assert sum(shop.apply(log).values()) == 58
    assert shop.outcome() == apply_sequentially(log)

    keys = {(entry["partition_key"], entry["id"]) for entry in log}
    shop.compact(200)
    assert (shop.compact(200), shop.apply(log)) == (
        CompactionResult(0, 0, len(keys)),
        {},
    )
    snapshots = {
        (row.partition_key, row.id): (row.subtotal, row.written_at)
        for row in shop.journal.entries().collect()
    }
    assert snapshots == {
        key: apply_sequentially(log)[0].get(key, (None, None)) for key in keys
    }


def test_compacting_late_request_rewrites_only_affected_archive_files(shop):
    target_requests = with_request_times(
        [
            request(seq, kind, "acct-1", "ord-1")
            for seq, kind in enumerate(["read", "delete", "replace"])
        ]
    )
    other_requests = with_request_times(
        [request(seq, "read", "acct-9", f"ord-{seq}") for seq in range(10, 40)]
    )
    shop.apply([target_requests[0], target_requests[2], *other_requests])
    shop.compact(5)
    target_files = files(shop.journal.archive.location)
    shop.compact(50)
    other_files = files(shop.journal.archive.location) - target_files
    assert len(other_files) == 2

    shop.apply(target_requests)
    shop.compact(50)
    assert other_files < files(shop.journal.archive.location)
    assert shop.outcome() == apply_sequentially([*target_requests, *other_requests])


def test_interrupted_compaction_does_not_lose_or_duplicate_requests(shop, monkeypatch):
    log = with_request_times(random_log(40))
    original_upsert = Table.upsert
    shop.apply(log[:30])
    for failing_table in (shop.journal.archive, shop.journal.folds):

        def upsert_then_fail(table, df, failing_table=failing_table):
            original_upsert(table, df)
            if table.location == failing_table.location:
                raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="power cut"
        ):
            patch.setattr(Table, "upsert", upsert_then_fail)
            shop.compact(20)
        assert sum(row.request_count for row in shop.journal.entries().collect()) == 30
    shop.apply(log)
    assert (shop.compact(20).kept, shop.outcome()) == (20, apply_sequentially(log))


def test_snapshot_does_not_restore_expired_document(shop):
    log = with_request_times(
        [request(seq, "replace", "acct-1", "ord-1") for seq in range(3)]
    )
    shop.apply(log[:2])
    expire_orders(shop.orders, at(100))
    shop.compact(100)
    assert shop.apply(log) == {"not_found": 1}
    shop.compact(100)
    assert shop.journal.entries().select("request_count", "present").collect() == [
        (3, False)
    ]
