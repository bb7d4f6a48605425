"""Tests for table storage, SQL catalog registration and temporary workspaces."""

from __future__ import annotations

import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, udf, when

from tests.rows import MAY_1, files, make_df, observation, order, write
from waitwatch import storage
from waitwatch.jobs.exports import export_rejects
from waitwatch.jobs.orders import expire_orders
from waitwatch.schemas import OBSERVATIONS_SCHEMA, ORDERS_SCHEMA
from waitwatch.sources.sql import RegistrationResult, ensure_registered, run_sql
from waitwatch.sources.stores import history_table, order_table
from waitwatch.sources.table import BROADCAST_KEY_BYTES

MAY_2 = datetime.date(2024, 5, 2)
MAY_3 = datetime.date(2024, 5, 3)


@pytest.fixture
def history(spark, tmp_path):
    table = history_table(spark, str(tmp_path / "the history"))
    table.append(
        make_df(
            spark,
            OBSERVATIONS_SCHEMA,
            [
                observation(day, option_id, 1.0)
                for day in (MAY_1, MAY_2)
                for option_id in (1, 2)
            ],
        )
    )
    return table


def values(table):
    return sorted(table.read().select("id", "time_val").collect())


def test_new_table_is_empty_with_expected_schema(spark, tmp_path):
    table = history_table(spark, str(tmp_path / "new"))
    assert (table.ensure(), table.ensure()) == (True, False)
    assert table.read().isEmpty()
    assert table.read().schema == table.schema


def test_upsert_preserves_unmatched_rows_and_unaffected_partitions(spark, history):
    unaffected_files = files(f"{history.location}/rundate={MAY_2}")
    history.upsert(
        make_df(
            spark,
            OBSERVATIONS_SCHEMA,
            [observation(MAY_1, 1, None), observation(MAY_3, 1, 3.0)],
        )
    )
    assert values(history) == [
        ("202405010001", None),
        ("202405010002", 1.0),
        ("202405020001", 1.0),
        ("202405020002", 1.0),
        ("202405030001", 3.0),
    ]
    assert files(f"{history.location}/rundate={MAY_2}") == unaffected_files


@pytest.mark.parametrize("broadcast_limit", [0, BROADCAST_KEY_BYTES])
def test_upsert_appends_to_insert_only_partition(
    spark, history, as_if_large, monkeypatch, broadcast_limit
):
    monkeypatch.setattr("waitwatch.sources.table.BROADCAST_KEY_BYTES", broadcast_limit)
    files_before = files(f"{history.location}/rundate={MAY_2}")
    history.upsert(
        make_df(
            spark,
            OBSERVATIONS_SCHEMA,
            [observation(MAY_1, 1, 5.0), observation(MAY_2, 3, 6.0)],
        )
    )
    assert [value for _, value in values(history)] == [5.0, 1.0, 1.0, 1.0, 6.0]
    assert files_before < files(f"{history.location}/rundate={MAY_2}")


def test_upsert_matches_ids_stored_in_another_partition(spark, history):
    history.upsert(
        make_df(
            spark,
            OBSERVATIONS_SCHEMA,
            [observation(MAY_1, option_id, 9.0, rundate=MAY_3) for option_id in (1, 2)],
        )
    )
    assert values(history) == [
        ("202405010001", 9.0),
        ("202405010002", 9.0),
        ("202405020001", 1.0),
        ("202405020002", 1.0),
    ]
    assert history.read([str(MAY_1)]).isEmpty()
    history.upsert(make_df(spark, OBSERVATIONS_SCHEMA, [observation(MAY_1, 1, 7.0)]))
    assert [value for _, value in values(history)] == [7.0, 9.0, 1.0, 1.0]


def test_append_evaluates_input_once_and_tracks_misplaced_rows(spark, history):
    evaluation_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda key: evaluation_count.add(1) or key, "string"
    ).asNondeterministic()
    misplaced_df = make_df(
        spark, OBSERVATIONS_SCHEMA, [observation(MAY_1, 3, 9.0, rundate=MAY_3)]
    )
    history.append(misplaced_df.withColumn("id", counting_udf("id")))
    assert evaluation_count.value == 1
    history.upsert(make_df(spark, OBSERVATIONS_SCHEMA, [observation(MAY_1, 3, 7.0)]))
    assert [value for _, value in values(history)] == [1.0, 1.0, 7.0, 1.0, 1.0]


def test_empty_append_is_noop(history):
    files_before = files(history.location)
    history.append(history.read().limit(0))
    history.append(history.read().filter("time_val * 2 < 0"))
    assert files(history.location) == files_before


def test_upsert_finds_untracked_misplaced_rows_after_interrupted_append(spark, history):
    def interrupt(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(type(history), "_note_strays", interrupt)
        history.append(
            make_df(
                spark, OBSERVATIONS_SCHEMA, [observation(MAY_1, 3, 9.0, rundate=MAY_3)]
            )
        )
    history.upsert(make_df(spark, OBSERVATIONS_SCHEMA, [observation(MAY_1, 3, 7.0)]))
    assert [value for _, value in values(history)] == [1.0, 1.0, 7.0, 1.0, 1.0]

    # Only the first write after the interruption does a full table scan.
    for file in files(f"{history.location}/rundate={MAY_2}"):
        file.write_bytes(b"made-up bytes that no reader accepts")
    assert (
        history.upsert(
            make_df(spark, OBSERVATIONS_SCHEMA, [observation(MAY_1, 3, 8.0)])
        )
        == 1
    )


def test_upsert_does_not_read_unaffected_partitions(spark, history):
    for file in files(f"{history.location}/rundate={MAY_2}"):
        file.write_bytes(b"made-up bytes that no reader accepts")
    history.upsert(make_df(spark, OBSERVATIONS_SCHEMA, [observation(MAY_1, 1, 5.0)]))
    assert sorted(row.time_val for row in history.read([str(MAY_1)]).collect()) == [
        1.0,
        5.0,
    ]


def test_rerun_restores_partition_after_interrupted_swap(spark, history):
    staging_dir = Path(history.location) / ".spark-staging-killed"
    partition_name = f"rundate={MAY_1}"
    staging_dir.mkdir()
    (staging_dir / "_SUCCESS").touch()
    (Path(history.location) / partition_name).rename(staging_dir / partition_name)
    history.upsert(make_df(spark, OBSERVATIONS_SCHEMA, [observation(MAY_1, 1, 5.0)]))
    assert [value for _, value in values(history)] == [5.0, 1.0, 1.0, 1.0]


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, history
):
    history.upsert(make_df(spark, OBSERVATIONS_SCHEMA, [observation(MAY_1, 3, 3.0)]))
    rows_before = values(history)
    unaffected_files = files(f"{history.location}/rundate={MAY_2}")
    assert history.compact(small_file_bytes=100) == set()
    assert (history.compact(), history.compact()) == ({str(MAY_1)}, set())
    assert values(history) == rows_before
    assert len(
        files(history.location) - unaffected_files
    ) == 1 and unaffected_files < files(history.location)


def test_failed_write_leaves_table_unchanged(spark, history):
    rows_before = values(history)
    failing_df = history.read().withColumn(
        "time_val", when(col("rundate") == MAY_2, raise_error("lost")).otherwise(5.0)
    )
    with pytest.raises(PySparkException, match="lost"):
        history.upsert(failing_df)
    assert values(history) == rows_before


def test_orphaned_files_from_interrupted_write_are_not_committed(spark, history):
    new_rows = [observation(MAY_3, 1, 3.0)]
    task_output_dir = (
        Path(history.location) / "_temporary" / "0" / "task_202405030500_0001_m_000000"
    )
    write(
        task_output_dir / f"rundate={MAY_3}" / "part-00000.parquet",
        OBSERVATIONS_SCHEMA,
        new_rows,
    )
    history.upsert(make_df(spark, OBSERVATIONS_SCHEMA, new_rows))
    assert history.read([str(MAY_3)]).count() == 1


def test_upsert_rejects_location_with_different_partitioning(spark, tmp_path):
    order_table(spark, str(tmp_path), buckets=2).append(
        make_df(spark, ORDERS_SCHEMA, [order("acct-1", "ord-1")])
    )
    assert order_table(spark, str(tmp_path)).partitioning.buckets == 2
    with pytest.raises(
        ValueError, match="not partitioned by partition_key_bucket_of_3"
    ):
        order_table(spark, str(tmp_path), buckets=3).upsert(
            make_df(spark, ORDERS_SCHEMA, [order("acct-1", "ord-1")])
        )


def test_export_rejects_refuses_to_overwrite_history_table(history):
    rows_before = values(history)
    with pytest.raises(ValueError, match="it holds rundate="):
        export_rejects(history.read(), history.location)
    assert values(history) == rows_before


def test_job_fails_when_required_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="typo"):
        expire_orders(
            order_table(spark, str(tmp_path / "typo")), datetime.datetime(2024, 5, 15)
        )


def test_ensure_registered_is_idempotent(spark, history, tmp_path):
    args = (history, "set_up_twice", "history", str(tmp_path / "it's here"))
    assert ensure_registered(*args) == RegistrationResult(
        database_created=True, table_created=True
    )
    history.append(make_df(spark, OBSERVATIONS_SCHEMA, [observation(MAY_3, 1, 1.0)]))
    assert ensure_registered(*args) == RegistrationResult(
        database_created=False, table_created=False
    )
    assert spark.table("set_up_twice.history").count() == 5
    assert [
        column.name
        for column in spark.catalog.listColumns("set_up_twice.history")
        if column.isPartition
    ] == ["rundate"]


@pytest.mark.parametrize(
    "value",
    ["it's", "'' OR true --", "back\\slash\\", ":other", "${spark.app.name}", "'"],
)
def test_sql_parameters_are_bound_verbatim(spark, value):
    result = run_sql(
        spark,
        "SELECT :value FROM numbers WHERE id < :limit",
        {"value": value, "limit": 2},
        {"numbers": spark.range(5)},
    )
    assert (result.found, result.rows.collect()) == (2, [(value,), (value,)])


def test_workspaces_are_unique_and_under_checkpoint_dir(spark):
    first, second = (Path(storage.create_workspace(spark, "test")) for _ in range(2))
    assert first != second
    assert first.parent == Path(storage.get_checkpoint_dir(spark))


def test_interim_tables_are_deleted_on_context_exit(spark):
    with storage.interim_tables(spark) as materialize:
        (file,) = (
            Path(uri.removeprefix("file://"))
            for uri in materialize(spark.range(3, numPartitions=1)).inputFiles()
        )
        assert file.exists()
    assert not file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(cluster_session)
