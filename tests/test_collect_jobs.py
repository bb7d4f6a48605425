"""Tests for the batch collection jobs, using a stub service with synthetic valid and malformed responses."""

from __future__ import annotations

import datetime
import io
import itertools
import urllib.request

import pytest

from tests.rows import (
    MAY_1,
    NOON,
    body,
    collect_dicts,
    files,
    landed,
    option,
    result_page,
    write,
)
from waitwatch import schemas
from waitwatch.jobs import collect as jobs
from waitwatch.jobs.collect import RunCount
from waitwatch.sources import service
from waitwatch.sources.pacing import RetryPolicy
from waitwatch.sources.stores import history_table, rejects_table, responses_table
from waitwatch.sources.table import Table
from waitwatch.streaming.collect import collect_incrementally

MAY_2 = datetime.date(2024, 5, 2)
REFERER = "https://times.example/"


def stub_service(bodies_by_url):
    """Return a stub service that serves ``bodies_by_url``, fails on other URLs and requires the Referer header."""

    def fetch(url, headers):
        return bodies_by_url[url] if headers == {"Referer": REFERER} else None

    return service.ServiceConfig(REFERER, fetch, retry=RetryPolicy(first_wait=0))


@pytest.fixture
def catalog(tmp_path):
    urls = ["good", "flaky", "garbled", "error page", None]
    return write(
        tmp_path / "catalog",
        schemas.OPTIONS_SCHEMA,
        [option(option_id, url) for option_id, url in enumerate(urls, 1)],
    )


def read_time_values(table):
    return [row["time_val"] for row in collect_dicts(table.read().orderBy("id"))]


def test_restart_fetches_only_missing_options_without_duplicates(
    spark, catalog, tmp_path
):
    def ingest(bodies_by_url, **options):
        responses_df = jobs.ingest_payloads(
            spark,
            MAY_1,
            stub_service(bodies_by_url),
            catalog,
            str(tmp_path / "responses"),
            **options,
        )
        return [
            (row["status"], row["body"])
            for row in collect_dicts(responses_df.orderBy("option_id"))
        ]

    failed = ("failed", None)
    no_url = ("no_url", None)
    first_run = ingest({"good": " é ".encode(), "garbled": b"\xff", "error page": ""})
    assert first_run == [("fetched", " é "), failed, failed, ("fetched", ""), no_url]
    assert ingest({"good": "changed", "flaky": "now"}) == [
        first_run[0],
        ("fetched", "now"),
        *first_run[2:],
    ]
    assert ingest({"good": "changed"}, refetch=True) == [
        ("fetched", "changed"),
        failed,
        failed,
        failed,
        no_url,
    ]
    log = (
        responses_table(spark, str(tmp_path / "responses"))
        .read()
        .orderBy("seq")
        .collect()
    )
    assert [row.run for row in log] == [1] * 5 + [2] * 5
    assert len({row.seq for row in log}) == 10
    assert [folder.name for folder in (tmp_path / "responses").glob("*=*")] == [
        f"response_rundate={MAY_1}"
    ]


def test_interrupted_ingest_keeps_committed_batches(
    spark, catalog, tmp_path, monkeypatch
):
    def ingest(response_body):
        config = service.ServiceConfig(
            REFERER,
            lambda url, headers: response_body,
            connections=1,
            options_per_connection=2,
        )
        return jobs.ingest_payloads(
            spark, MAY_1, config, catalog, str(tmp_path / "responses")
        )

    def append_then_fail(table, df, append=Table.append, **options):
        append(table, df, **options)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Table, "append", append_then_fail)
        ingest("before")
    bodies = [row.body for row in ingest("after").orderBy("option_id").collect()]
    assert bodies == ["before", "before", "after", "after", None]


def test_daily_run_records_every_option_and_rerun_repairs_rejects(
    spark, catalog, tmp_path
):
    history = history_table(spark, str(tmp_path / "history"))
    rejects = rejects_table(spark, str(tmp_path / "rejects"))
    locations = (
        catalog,
        str(tmp_path / "responses"),
        history.location,
        rejects.location,
    )
    bodies_by_url = {
        "good": body(6, "Weeks"),
        "garbled": b"\xff",
        "error page": "<html>",
    }

    assert jobs.daily_run(spark, MAY_1, stub_service(bodies_by_url), *locations) == [
        RunCount(MAY_1, "api", 5, 4)
    ]
    assert (read_time_values(history), rejects.read().count()) == (
        [1.4, None, None, None, None],
        4,
    )
    assert jobs.daily_run(
        spark, MAY_1, stub_service({"flaky": body(2)}), *locations
    ) == [RunCount(MAY_1, "api", 5, 3)]
    assert (read_time_values(history), rejects.read().count()) == (
        [1.4, 2.0, None, None, None],
        3,
    )


def test_replay_overwrites_only_replayed_options_for_run_date(spark, catalog, tmp_path):
    history = history_table(spark, str(tmp_path / "history"))
    rejects = rejects_table(spark, str(tmp_path / "rejects"))
    initial_rows = [
        landed(1, 1, body=None),
        landed(2, 2, body=body(2)),
        landed(3, 1, MAY_2, body=body(3)),
    ]
    payloads = write(tmp_path / "first", schemas.PAYLOADS_SCHEMA, initial_rows)
    counts = jobs.collect_landed(
        spark, catalog, history.location, payloads, rejects_location=rejects.location
    )
    assert counts == [RunCount(MAY_1, "api", 2, 1), RunCount(MAY_2, "api", 1, 0)]

    other_partition_files = files(f"{history.location}/rundate={MAY_2}")
    replayed = write(
        tmp_path / "replay",
        schemas.PAYLOADS_SCHEMA,
        [landed(4, 1, body=body(1)), landed(5, 1, MAY_2, body=body(9))],
    )
    jobs.collect_landed(
        spark,
        catalog,
        history.location,
        replayed,
        rejects_location=rejects.location,
        run_date=MAY_1,
    )
    assert read_time_values(history) == [1.0, 2.0, 3.0]
    assert files(f"{history.location}/rundate={MAY_2}") == other_partition_files
    assert rejects.read().isEmpty()


def test_latest_source_wins_and_api_wins_ties(spark, catalog, tmp_path):
    history = history_table(spark, str(tmp_path / "history"))
    payloads = write(
        tmp_path / "payloads",
        schemas.PAYLOADS_SCHEMA,
        [landed(option_id, option_id, body=body(1)) for option_id in (1, 2)],
    )
    later = NOON + datetime.timedelta(microseconds=1)
    pages = [
        landed(1, 1, html=result_page("2 Months")),
        landed(2, 2, MAY_1, later, html=result_page("Paused")),
    ]
    counts = jobs.collect_landed(
        spark,
        catalog,
        history.location,
        payloads,
        write(tmp_path / "pages", schemas.RESULT_PAGES_SCHEMA, pages),
    )
    assert counts == [RunCount(MAY_1, "api", 1, 0), RunCount(MAY_1, "page", 1, 1)]
    assert read_time_values(history) == [1.0, None]


def test_replaying_daily_run_responses_is_idempotent(spark, catalog, tmp_path):
    history = history_table(spark, str(tmp_path / "history"))
    responses = str(tmp_path / "responses")
    jobs.daily_run(
        spark,
        MAY_1,
        stub_service({"good": body(3)}),
        catalog,
        responses,
        history.location,
    )
    before = collect_dicts(history.read().orderBy("id"))
    assert jobs.collect_landed(spark, catalog, history.location, responses) == [
        RunCount(MAY_1, "api", 5, 4)
    ]
    collect_incrementally(
        spark, catalog, responses, history.location, str(tmp_path / "state")
    )
    assert collect_dicts(history.read().orderBy("id")) == before


def test_run_counts_do_not_trigger_an_extra_spark_job(
    spark, catalog, tmp_path, monkeypatch
):
    payloads = write(
        tmp_path / "payloads",
        schemas.PAYLOADS_SCHEMA,
        [landed(1, 1), landed(2, 2, MAY_2, body=body(1))],
    )
    for action in ("collect", "count"):
        monkeypatch.setattr(type(spark.range(0)), action, None)
    counts = jobs.collect_landed(spark, catalog, str(tmp_path / "history"), payloads)
    assert counts == [RunCount(MAY_1, "api", 1, 1), RunCount(MAY_2, "api", 1, 0)]


def test_null_seq_fails_before_any_write(spark, catalog, tmp_path):
    payloads = write(
        tmp_path / "payloads", schemas.PAYLOADS_SCHEMA, [landed(None, 1, body=body(1))]
    )
    with pytest.raises(Exception, match="a landed row has no seq"):
        jobs.collect_landed(spark, catalog, str(tmp_path / "history"), payloads)
    assert not files(tmp_path / "history")


def test_any_arrival_order_matches_single_batch_result(spark, tmp_path):
    """The page's fetch time falls between the two API responses; the higher seq is tested both after and before it."""
    hour = datetime.timedelta(hours=1)
    cases = list(
        enumerate(
            itertools.product((hour, -hour), itertools.permutations((2, 5, "page"))), 1
        )
    )
    catalog = write(
        tmp_path / "catalog",
        schemas.OPTIONS_SCHEMA,
        [option(option_id) for option_id, _ in cases],
    )
    history = history_table(spark, str(tmp_path / "history"))
    for batch_id in range(3):
        batch = [
            (option_id, offset, order[batch_id]) for option_id, (offset, order) in cases
        ]
        pages = [
            landed(option_id, option_id, html=result_page("9 Months"))
            for option_id, _, event in batch
            if event == "page"
        ]
        payloads = [
            landed(
                100 * event + option_id,
                option_id,
                MAY_1,
                NOON + (offset if event == 5 else -offset),
                body=body(event),
            )
            for option_id, offset, event in batch
            if event != "page"
        ]
        landing = write(
            tmp_path / "landed" / f"{batch_id}.parquet",
            schemas.PAYLOADS_SCHEMA,
            payloads,
        )
        if batch_id == 1:
            jobs.collect_landed(spark, catalog, history.location, landing, log="landed")
        else:
            collect_incrementally(
                spark,
                catalog,
                landing,
                history.location,
                f"{tmp_path}/state-{batch_id}",
                log="landed",
            )
        pages_location = write(
            tmp_path / f"pages-{batch_id}", schemas.RESULT_PAGES_SCHEMA, pages
        )
        jobs.collect_landed(
            spark, catalog, history.location, pages_location=pages_location
        )
    assert read_time_values(history) == [5.0] * 6 + [9.0] * 6


def test_http_get_sends_headers_and_rejects_file_urls(monkeypatch):
    def urlopen(request, timeout):
        return io.BytesIO(
            f"{request.full_url} {request.get_header('Referer')} {timeout}".encode()
        )

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert (
        service.http_get(f"{REFERER}a", {"Referer": REFERER})
        == f"{REFERER}a {REFERER} 30".encode()
    )
    with pytest.raises(ValueError, match="not an HTTP address"):
        service.http_get("file:///etc/hostname", {})
