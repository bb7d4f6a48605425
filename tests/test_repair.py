"""Tests for replays and repairs across logs with independent sequence numbers. All responses are synthetic."""

from __future__ import annotations

import datetime

import pytest

from tests.rows import MAY_1, NOON, body, files, landed, option, result_page, write
from waitwatch import schemas
from waitwatch.jobs.collect import RunCount, collect_landed, daily_run
from waitwatch.jobs.imports import collect_saved
from waitwatch.jobs.repair import repair_from_files, repair_from_log
from waitwatch.plans.precedence import WriteMode
from waitwatch.sources.pacing import RetryPolicy
from waitwatch.sources.service import ServiceConfig
from waitwatch.sources.stores import history_table, rejects_table
from waitwatch.streaming.collect import collect_incrementally

MAY_2 = datetime.date(2024, 5, 2)
UNAVAILABLE_SERVICE = ServiceConfig(
    "https://times.example/", lambda url, headers: None, retry=RetryPolicy(attempts=1)
)


@pytest.fixture
def catalog(tmp_path):
    return write(
        tmp_path / "catalog",
        schemas.OPTIONS_SCHEMA,
        [option(option_id, "url") for option_id in (1, 2, 3)],
    )


@pytest.fixture
def history(spark, tmp_path):
    return history_table(spark, str(tmp_path / "history"))


def read_time_values(history):
    return [row.time_val for row in history.read().orderBy("id").collect()]


def save(directory, responses):
    directory.mkdir()
    for name, content in responses.items():
        (directory / f"{name}.json").write_text(content)
    return str(directory)


def test_repair_from_either_source_overwrites_failed_day_despite_lower_seq(
    spark, catalog, history, tmp_path
):
    rejects = rejects_table(spark, str(tmp_path / "rejects"))
    table_paths = catalog, history.location, rejects.location
    daily_run(
        spark,
        MAY_1,
        UNAVAILABLE_SERVICE,
        catalog,
        str(tmp_path / "responses"),
        *table_paths[1:],
    )
    saved_dir = save(
        tmp_path / "saved",
        {"2024-05-01_1_70": body(1), "2024-05-01_2_80": body(2), "2024-05-02_3_90": ""},
    )
    log_rows = [
        landed(1, 2, body=None),
        landed(3, 3, body=body(3)),
        landed(2, 3),
        landed(4, 9),
        landed(5, 1, MAY_2),
    ]
    payloads_path = write(tmp_path / "payloads", schemas.PAYLOADS_SCHEMA, log_rows)

    for third_value in (None, 3.0):
        assert repair_from_files(spark, MAY_1, saved_dir, *table_paths) == RunCount(
            MAY_1, "api", options=2, rejects=0
        )
        assert read_time_values(history) == [1.0, 2.0, third_value]
        assert repair_from_log(spark, MAY_1, payloads_path, *table_paths) == RunCount(
            MAY_1, "api", options=2, rejects=1
        )
        assert read_time_values(history) == [1.0, None, 3.0]
    assert [row.id for row in rejects.read().collect()] == ["202405010002"]
    assert (
        repair_from_files(
            spark, datetime.date(2024, 5, 3), saved_dir, *table_paths
        ).options
        == 0
    )


def test_stale_seq_is_ignored_even_after_write_from_another_log(
    spark, catalog, history, tmp_path
):
    def ingest_response(seq, value):
        write(
            tmp_path / "landed" / f"{seq}.parquet",
            schemas.PAYLOADS_SCHEMA,
            [landed(seq, 1, body=body(value))],
        )
        return collect_incrementally(
            spark,
            catalog,
            str(tmp_path / "landed"),
            history.location,
            str(tmp_path / "s"),
        )

    daily_run(
        spark,
        MAY_1,
        UNAVAILABLE_SERVICE,
        catalog,
        str(tmp_path / "responses"),
        history.location,
    )
    assert ingest_response(5, 5) == [[RunCount(MAY_1, "api", 1, 0)]]
    other_log_path = write(
        tmp_path / "other", schemas.PAYLOADS_SCHEMA, [landed(1, 1, body=body(9))]
    )
    collect_landed(spark, catalog, history.location, other_log_path, run_date=MAY_1)
    assert (ingest_response(4, 4), read_time_values(history)[0]) == ([[]], 9.0)
    ingest_response(6, 6)
    assert read_time_values(history) == [6.0, None, None]


def test_catch_up_leaves_repaired_history_untouched_but_replay_overwrites_it(
    spark, catalog, history, tmp_path
):
    payloads_path = write(
        tmp_path / "payloads",
        schemas.PAYLOADS_SCHEMA,
        [landed(1, 1), landed(2, 3, body=body(3))],
    )
    pages = [
        landed(
            1, 2, MAY_1, NOON + datetime.timedelta(hours=1), html=result_page("Paused")
        )
    ]
    paths = (
        catalog,
        history.location,
        payloads_path,
        write(tmp_path / "pages", schemas.RESULT_PAGES_SCHEMA, pages),
    )
    collect_landed(spark, *paths)
    saved_dir = save(
        tmp_path / "saved", {"2024-05-01_1_1": body(1), "2024-05-01_2_1": body(2)}
    )
    report_df = collect_saved(
        spark, saved_dir, catalog, str(tmp_path / "from files"), history.location
    )
    assert sorted(report_df.select("outcome", "time_val").collect()) == [
        ("recorded", 1.0),
        ("recorded", 2.0),
    ]

    repaired_files = files(history.location)
    assert collect_landed(spark, *paths, intent=WriteMode.CATCH_UP) == [
        RunCount(MAY_1, "api", 1, 0)
    ]
    assert (read_time_values(history), files(history.location)) == (
        [1.0, 2.0, 3.0],
        repaired_files,
    )
    collect_landed(spark, *paths)
    assert read_time_values(history) == [None, None, 3.0]
