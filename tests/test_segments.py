"""Tests for the order table's file-level rewrites, data skipping and crash recovery."""

from __future__ import annotations

import datetime
import shutil
from dataclasses import fields
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import files, make_df, order, request
from waitwatch.jobs import orders as jobs
from waitwatch.schemas import ORDER_REQUESTS_SCHEMA, ORDERS_SCHEMA
from waitwatch.sources.segments import SegmentedTable
from waitwatch.sources.stores import order_table
from waitwatch.sources.table import Table

# Three loads for one account with interleaved ids, so min/max id statistics cannot be used to prune files.
LOADS = [
    [order("hot", f"ord-{n:04}", ttl=100 * (load + 1)) for n in range(load, 600, 3)]
    for load in range(3)
]
STORED_SUBTOTALS = {row["id"]: 10.0 for load in LOADS for row in load}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    table = order_table(spark, str(tmp_path_factory.mktemp("loaded")), buckets=2)
    for load in LOADS:
        table.append(make_df(spark, ORDERS_SCHEMA, load))
    return table.location


@pytest.fixture
def orders(spark, loaded, tmp_path):
    return order_table(
        spark, str(shutil.copytree(loaded, tmp_path / "the orders 100%"))
    )


def read_subtotals(table):
    rows = table.read().select("id", "subtotal").collect()
    assert len(dict(rows)) == len(rows)
    return dict(rows)


def find_order_file(table, order_id):
    (file,) = (
        file
        for file in files(table.location)
        if order_id in pq.ParquetFile(file).read()["id"].to_pylist()
    )
    return file


def corrupt_data_pages(file: Path) -> None:
    """Corrupt a Parquet file's data pages, leaving its footer, dictionary pages and Bloom filter readable."""
    row_group = pq.read_metadata(file).row_group(0)
    content = bytearray(file.read_bytes())
    size = sum(
        row_group.column(index).total_compressed_size
        for index in range(row_group.num_columns)
    )
    dictionary_bytes = {
        offset: content[offset]
        for column in map(row_group.column, range(row_group.num_columns))
        for offset in range(
            column.dictionary_page_offset or column.data_page_offset,
            column.data_page_offset,
        )
    }
    content[4 : 4 + size] = bytes(
        dictionary_bytes.get(offset, 255) for offset in range(4, 4 + size)
    )
    file.write_bytes(content)
    file.with_name(f".{file.name}.crc").unlink()


@pytest.mark.parametrize(
    ("kind", "subtotal"), [("put", 5.0), ("replace", 11.0), ("delete", None)]
)
def test_changing_one_document_rewrites_only_its_own_file(
    spark, orders, tmp_path, kind, subtotal
):
    other_files = files(orders.location) - {find_order_file(orders, "ord-0301")}
    requests_df = make_df(
        spark,
        ORDER_REQUESTS_SCHEMA,
        [request(1, kind, "hot", "ord-0301", {"subtotal": 5})],
    )
    if kind == "put":
        jobs.put_orders(orders, requests_df, str(tmp_path / "quarantine"))
    else:
        {"replace": jobs.modify_orders, "delete": jobs.delete_orders}[kind](
            orders, requests_df
        )
    assert (
        len(other_files) == 2
        and len(files(orders.location) - other_files) == 1
        and other_files < files(orders.location)
    )
    assert read_subtotals(orders) == {
        key: value
        for key, value in (STORED_SUBTOTALS | {"ord-0301": subtotal}).items()
        if value
    }


def test_point_lookups_and_upserts_skip_unrelated_files(spark, orders):
    for file in files(orders.location) - {find_order_file(orders, "ord-0301")}:
        corrupt_data_pages(file)
    assert jobs.read_orders(orders, "hot", "ord-0300x").collect() == []
    keys_df = spark.createDataFrame(
        [("hot", "ord-0301"), ("hot", "ord-0300x"), (None, None)],
        ["partition_key", "id"],
    )
    results = {
        row.id: (row.found, row.subtotal)
        for row in jobs.look_up_orders(orders, keys_df).collect()
    }
    assert results == {
        "ord-0301": (True, 10.0),
        "ord-0300x": (False, None),
        None: (False, None),
    }
    orders.upsert(make_df(spark, ORDERS_SCHEMA, [order("hot", "ord-0301", 7.0)]))
    assert [
        row.subtotal for row in jobs.read_orders(orders, "hot", "ord-0301").collect()
    ] == [7.0]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        jobs.read_orders(orders, "hot", "ord-0300").collect()


def test_expiry_skips_files_without_expired_rows(orders):
    unexpired_files = files(orders.location) - {find_order_file(orders, "ord-0000")}
    for file in unexpired_files:
        corrupt_data_pages(file)
    now = LOADS[0][0]["written_at"] + datetime.timedelta(seconds=199)
    assert jobs.expire_orders(orders, now) == jobs.RetentionResult(
        kept=400, removed=200
    )
    assert [
        pq.read_metadata(file).num_rows
        for file in files(orders.location) - unexpired_files
    ] == [0]


def test_crash_during_segment_swap_does_not_lose_or_duplicate_documents(
    spark, orders, loaded, tmp_path
):
    """Simulate a crash with the first segment swapped, the second deleted but not replaced, and the third untouched."""
    updates_df = make_df(
        spark,
        ORDERS_SCHEMA,
        [order("hot", f"ord-{number:04}", 1.0) for number in (0, 1, 2, 900)],
    )
    expected_table = order_table(
        spark, str(shutil.copytree(loaded, tmp_path / "finished"))
    )
    expected_table.upsert(updates_df)
    first_segment, second_segment = (
        find_order_file(orders, order_id).parent
        for order_id in ("ord-0000", "ord-0001")
    )
    staging_dir = shutil.copytree(
        expected_table.location, Path(orders.location) / ".spark-staging-killed"
    )
    shutil.rmtree(first_segment)
    (staging_dir / first_segment.relative_to(orders.location)).rename(first_segment)
    shutil.rmtree(second_segment)

    orders.recover()
    assert read_subtotals(orders) == STORED_SUBTOTALS | dict.fromkeys(
        ["ord-0000", "ord-0001", "ord-0900"], 1.0
    )
    orders.upsert(updates_df)
    orders.compact()
    orders.recover()
    assert read_subtotals(orders) == read_subtotals(expected_table)


def test_next_writer_completes_compaction_interrupted_after_bucket_deletion(
    spark, orders, monkeypatch
):
    def delete_bucket_and_fail(table, copy):
        shutil.rmtree(next(Path(table.location).glob("*=*")))
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(SegmentedTable, "_restore", delete_bucket_and_fail)
        orders.compact()
    orders.upsert(make_df(spark, ORDERS_SCHEMA, [order("hot", "ord-0000", 1.0)]))
    assert (orders.compact(), len(orders.read().inputFiles())) == (set(), 1)
    assert read_subtotals(orders) == STORED_SUBTOTALS | {"ord-0000": 1.0}


def test_unsegmented_bucket_layout_is_still_supported(spark, tmp_path):
    segmented = order_table(spark, str(tmp_path))
    table_kwargs = {
        field.name: getattr(segmented, field.name)
        for field in fields(segmented)
        if field.name != "skipping"
    }
    Table(**table_kwargs).append(
        make_df(spark, ORDERS_SCHEMA, [order("a", "old", ttl=1), order("b", "kept")])
    )
    orders = order_table(spark, str(tmp_path))
    assert jobs.expire_orders(
        orders, datetime.datetime(2025, 1, 1)
    ) == jobs.RetentionResult(kept=1, removed=1)
    orders.upsert(make_df(spark, ORDERS_SCHEMA, [order("b", "kept", 2.0)]))
    assert read_subtotals(orders) == {"kept": 2.0}
