"""Tests that each stream matches its batch result despite out-of-order data, restarts and a crash."""

from __future__ import annotations

import datetime
import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests import odd_data
from tests.compare import assert_matches_sql
from tests.rows import (
    MAY_1,
    body,
    files,
    landed,
    observation,
    option,
    order,
    request,
    write,
)
from waitwatch import schemas
from waitwatch.jobs.collect import RunCount
from waitwatch.queries import load_equivalent_sql
from waitwatch.sources.datasets import DATASET_SCHEMAS, read_dataset, dataset_location
from waitwatch.sources.stores import history_table
from waitwatch.sources.table import Table
from waitwatch.streaming import alerts, fetches
from waitwatch.streaming.collect import collect_incrementally
from waitwatch.streaming.orders import watch_order_requests


def split_into_batches(name: str) -> list[list[dict]]:
    """Split a dataset into three batches: older rows, newer rows, and a random 20% of all rows that arrives late."""
    rows = odd_data.generate_datasets()[name]
    random.Random(0).shuffle(rows)
    late_rows = rows[: len(rows) // 5]
    on_time_rows = sorted(
        rows[len(late_rows) :], key=lambda row: row.get("seq", row.get("rundate"))
    )
    return [
        on_time_rows[: len(on_time_rows) // 4],
        on_time_rows[len(on_time_rows) // 4 :],
        late_rows,
    ]


@pytest.fixture
def rough_ride(
    tmp_path: Path, monkeypatch: pytest.MonkeyPatch
) -> Callable[..., DataFrame]:
    """Run a job after each batch lands. The second run crashes right after its first table write and is retried."""

    def fail_after_write(write_to_table: Callable[..., None]) -> Callable[..., None]:
        def wrapper(*args, **kwargs):
            write_to_table(*args, **kwargs)
            raise RuntimeError("power cut")

        return wrapper

    def run_with_crash(job: Callable[..., DataFrame], *dataset_names: str) -> DataFrame:
        locations = [
            *(str(tmp_path / name) for name in dataset_names),
            str(tmp_path / "state"),
        ]
        for batch_index in range(3):
            for name in dataset_names:
                write(
                    tmp_path / name / f"{batch_index}.parquet",
                    DATASET_SCHEMAS[name],
                    split_into_batches(name)[batch_index],
                )
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    for method in ("replace_partitions", "upsert"):
                        patch.setattr(
                            Table, method, fail_after_write(getattr(Table, method))
                        )
                    job(*locations)
            result_df = job(*locations)
        return result_df

    return run_with_crash


@pytest.mark.parametrize(
    ("query", "watch", "inputs"),
    [
        ("stream_fetch_health", fetches.watch_fetch_health, ["api_payloads"]),
        ("stream_retry_bursts", fetches.watch_retry_bursts, ["api_payloads"]),
        (
            "stream_fallback_match",
            fetches.watch_fallbacks,
            ["api_payloads", "result_pages"],
        ),
        ("stream_change_alerts", alerts.watch_changes, ["observations"]),
    ],
)
def test_monitor_matches_batch_result(spark, odd_dir, rough_ride, query, watch, inputs):
    result_df = rough_ride(lambda *locations: watch(spark, *locations), *inputs)
    assert_matches_sql(result_df, load_equivalent_sql(query), odd_dir)


def test_order_outcomes_match_batch_result(spark, odd_dir, rough_ride):
    store_path = dataset_location(odd_dir, "order_store")
    result_df = rough_ride(
        lambda *locations: watch_order_requests(spark, store_path, *locations),
        "order_requests",
    )
    assert_matches_sql(
        result_df.drop("requested_at"),
        load_equivalent_sql("stream_order_outcomes"),
        odd_dir,
    )


def test_incremental_collection_matches_batch_result(
    spark, odd_dir, rough_ride, tmp_path
):
    history = history_table(spark, str(tmp_path / "history"))
    catalog_path = dataset_location(odd_dir, "form_options")
    history.append(read_dataset(spark, odd_dir, "observations"))
    rough_ride(
        lambda payloads, state: collect_incrementally(
            spark, catalog_path, payloads, history.location, state
        ),
        "api_payloads",
    )
    assert_matches_sql(
        history.read().drop(*schemas.METADATA_COLUMNS),
        load_equivalent_sql("incremental_collect"),
        odd_dir,
    )


def test_backlog_can_be_processed_in_multiple_micro_batches(spark, odd_dir, tmp_path):
    for batch_index, rows in enumerate(split_into_batches("api_payloads")):
        write(
            tmp_path / "landed" / f"{batch_index}.parquet",
            schemas.PAYLOADS_SCHEMA,
            rows,
        )
    result_df = fetches.watch_fetch_health(
        spark, str(tmp_path / "landed"), str(tmp_path / "state"), files_per_batch=1
    )
    assert_matches_sql(result_df, load_equivalent_sql("stream_fetch_health"), odd_dir)
    assert len(list(tmp_path.glob("state/checkpoint/commits/[0-9]"))) == 3


def test_alerts_compare_against_points_from_earlier_batches(spark, odd_dir, tmp_path):
    observations = odd_data.generate_datasets()["observations"]
    for batch_index, months in enumerate(((12, 1), (2,), (3, 4))):
        write(
            tmp_path / "landed" / f"{batch_index}.parquet",
            schemas.OBSERVATIONS_SCHEMA,
            [row for row in observations if row["rundate"].month in months],
        )
        result_df = alerts.watch_changes(
            spark, str(tmp_path / "landed"), str(tmp_path / "state")
        )
    assert_matches_sql(result_df, load_equivalent_sql("stream_change_alerts"), odd_dir)


def test_older_response_does_not_overwrite_newer_and_every_batch_is_reported(
    spark, tmp_path
):
    catalog_path = write(
        tmp_path / "catalog", schemas.OPTIONS_SCHEMA, [option(1), option(2)]
    )
    history = history_table(spark, str(tmp_path / "history"))

    def run_collector():
        return collect_incrementally(
            spark,
            catalog_path,
            str(tmp_path / "landed"),
            history.location,
            str(tmp_path / "state"),
        )

    write(
        tmp_path / "landed" / "first.parquet",
        schemas.PAYLOADS_SCHEMA,
        [landed(5, 1, body=body(5))],
    )
    assert run_collector() == [[RunCount(MAY_1, "api", 1, 0)]]
    write(
        tmp_path / "landed" / "second.parquet",
        schemas.PAYLOADS_SCHEMA,
        [landed(4, 1, body=body(4)), landed(3, 2, body=None)],
    )
    assert run_collector() == [[RunCount(MAY_1, "api", 1, 1)]]
    assert run_collector() == []
    assert history.read().orderBy("id").select("seq", "time_val").collect() == [
        (5, 5.0),
        (3, None),
    ]


def corrupt_other_buckets(state_dir: Path, predicate: Callable[[dict], bool]) -> None:
    """Corrupt the files of every bucket with no row matching ``predicate``, so that reading those buckets fails."""
    bucket_by_file = {
        file: file.parent.name.partition("=")[2] for file in files(state_dir)
    }
    matching_buckets = {
        bucket
        for file, bucket in bucket_by_file.items()
        if any(map(predicate, pq.ParquetFile(file).read().to_pylist()))
    }
    files_to_corrupt = [
        file
        for file, bucket in bucket_by_file.items()
        if bucket not in matching_buckets
    ]
    assert files_to_corrupt and len(matching_buckets) == 1
    for file in files_to_corrupt:
        file.write_bytes(b"not Parquet")


def test_single_request_batch_reads_only_its_own_bucket(spark, tmp_path):
    store_path = write(
        tmp_path / "store",
        schemas.ORDERS_SCHEMA,
        [order("acct-1", f"ord-{number}") for number in range(20)],
    )
    args = (spark, store_path, str(tmp_path / "landed"), str(tmp_path / "state"))
    read_requests = [
        request(100 + number, "read", "acct-1", f"ord-{number}") for number in range(20)
    ]
    write(
        tmp_path / "landed" / "1.parquet", schemas.ORDER_REQUESTS_SCHEMA, read_requests
    )
    watch_order_requests(*args)
    corrupt_other_buckets(tmp_path / "state", lambda row: row["id"] == "ord-7")

    files_before = files(tmp_path / "state")
    write(
        tmp_path / "landed" / "2.parquet",
        schemas.ORDER_REQUESTS_SCHEMA,
        [request(1, "delete", "acct-1", "ord-7")],
    )
    watch_order_requests(*args)
    (rewritten_file,) = files(tmp_path / "state") - files_before
    outcomes = [
        (row["seq"], row["outcome"])
        for row in pq.read_table(rewritten_file).to_pylist()
        if row["id"] == "ord-7"
    ]
    assert outcomes == [(1, "ok"), (107, "not_found")]


def test_new_point_reads_only_its_own_bucket_and_rewrites_no_files(spark, tmp_path):
    args = (spark, str(tmp_path / "landed"), str(tmp_path / "state"))
    write(
        tmp_path / "landed" / "1.parquet",
        schemas.OBSERVATIONS_SCHEMA,
        [observation(MAY_1, n, 4.0) for n in range(20)],
    )
    alerts.watch_changes(*args)
    corrupt_other_buckets(
        tmp_path / "state", lambda row: row["office_key"] == "Office 7"
    )

    files_before = files(tmp_path / "state")
    may_2 = datetime.date(2024, 5, 2)
    write(
        tmp_path / "landed" / "2.parquet",
        schemas.OBSERVATIONS_SCHEMA,
        [observation(may_2, 7, 5.5)],
    )
    assert alerts.watch_changes(*args).select("rundate", "direction").collect() == [
        (may_2, "up")
    ]
    assert files_before < files(tmp_path / "state")
