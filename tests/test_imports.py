"""Tests for importing dumps and saved responses. All documents and files, including malformed ones, are synthetic."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.rows import (
    MAY_1,
    NOON,
    body,
    collect_dicts,
    make_df,
    labels,
    observation,
    option,
    write,
)
from waitwatch.jobs.collect import RunCount
from waitwatch.jobs.imports import (
    ImportCounts,
    collect_saved,
    import_catalog_dump,
    import_history_dump,
)
from waitwatch.jobs.takeover import DumpLocations, take_over
from waitwatch.plans import dashboard
from waitwatch.schemas import (
    DASHBOARD_REQUESTS_SCHEMA,
    OBSERVATIONS_SCHEMA,
    OPTIONS_SCHEMA,
)
from waitwatch.sources.saved_responses import read_saved_responses
from waitwatch.sources.service import ServiceConfig
from waitwatch.sources.stores import (
    catalog_table,
    history_table,
    payloads_table,
    corrupt_records_table,
)


def test_mixed_schema_import_is_idempotent_and_quarantines_invalid_lines(
    spark, tmp_path
):
    common_fields = {
        "rundate": "2024-05-01",
        "formKey": "F",
        "categoryKey": "C",
        "officeKey": "é",
        "_etag": 7,
    }
    variants = [
        {"id": "a", "time_val": 2.5},
        {"id": "b", "time_val": "25E-1"},
        {"id": "c", "form_result_msg": ""},
    ]
    invalid_lines = [
        '{"id": "cut',
        "[1]",
        json.dumps(common_fields),
        json.dumps(common_fields | {"id": "d", "rundate": "2024-02-30"}),
    ]
    (tmp_path / "dump").write_text(
        "\n".join(
            [
                *(json.dumps(common_fields | variant) for variant in variants * 2),
                "",
                *invalid_lines,
            ]
        )
    )
    locations = [str(tmp_path / name) for name in ("dump", "history", "unreadable")]
    for _ in range(2):
        assert import_history_dump(spark, *locations) == ImportCounts(
            read=10, imported=3, set_aside=4
        )
    history_df = (
        history_table(spark, locations[1])
        .read()
        .select("id", "office_key", "time_val", "form_result_msg")
    )
    assert sorted(history_df.collect()) == [
        ("a", "é", 2.5, None),
        ("b", "é", 2.5, None),
        ("c", "é", None, ""),
    ]
    assert sorted(
        line for (line,) in corrupt_records_table(spark, locations[2]).read().collect()
    ) == sorted(invalid_lines)


def dump_line(office, **fields):
    return json.dumps(
        {"formKey": "F", "categoryKey": " C ", "officeKey": office} | fields
    )


@pytest.mark.parametrize(
    "bad",
    [[], ["{", dump_line("A", id=None, rundate="2024-05-01"), dump_line(None, id="a")]],
)
def test_dump_without_valid_documents_leaves_history_empty(spark, tmp_path, bad):
    (tmp_path / "dump").write_text("\n".join(["", *bad, " "]))
    locations = [str(tmp_path / name) for name in ("dump", "history", "unreadable")]
    assert import_history_dump(spark, *locations) == ImportCounts(
        read=len(bad), imported=0, set_aside=len(bad)
    )
    assert history_table(spark, locations[1]).read().isEmpty()


@pytest.mark.parametrize("copies", [1, 2])
def test_later_dump_upserts_by_id_across_date_partitions(spark, tmp_path, copies):
    first_dump = {"202405010001": 1, "202405010002": 2, "": 3, "202405040001": 4}
    second_dump = {"202405010001": 5, "202405010002": 1, "": 5, "202405040002": 4}
    history_path = str(tmp_path / "history")
    quarantine_path = str(tmp_path / "unreadable")
    for name, day_by_id in {"first": first_dump, "second": second_dump}.items():
        lines = [
            dump_line(name, id=doc_id, rundate=f"2024-05-0{day}")
            for doc_id, day in day_by_id.items()
        ] * copies
        (tmp_path / name).write_text(
            "\n".join(
                [*lines, dump_line(None, id="202405040001", rundate="2024-05-04")]
            )
        )
        assert import_history_dump(
            spark, str(tmp_path / name), history_path, quarantine_path
        ) == ImportCounts(len(lines) + 1, 4, 1)
    stored_rows = (
        history_table(spark, history_path)
        .read()
        .select("id", F.day("rundate"), "office_key")
        .collect()
    )
    assert sorted(stored_rows) == sorted(
        [
            ("202405040001", 4, "first"),
            *((*row, "second") for row in second_dump.items()),
        ]
    )


def test_catalog_import_preserves_ids_and_urls_and_quarantines_invalid_documents(
    spark, tmp_path
):
    valid_lines = [
        dump_line(
            "é",
            id="7",
            gather_date="2024-02-02T09:30:00",
            api_url="https://a.example/7",
            _ts=1,
        ),
        dump_line("é", id="0012", gather_date="2024-13-13T09:30:00", api_url=""),
        dump_line("", id=40),
    ]
    invalid_lines = [
        "{",
        dump_line("A"),
        dump_line(None, id="3"),
        *(dump_line("A", id=invalid_id) for invalid_id in ("1.5", 1.5, " 2", "9" * 20)),
    ]
    (tmp_path / "dump").write_text(
        "\n".join([*valid_lines, *invalid_lines, valid_lines[0]])
    )
    locations = [str(tmp_path / name) for name in ("dump", "catalog", "unreadable")]
    for _ in range(2):
        assert import_catalog_dump(spark, *locations) == ImportCounts(
            read=11, imported=3, set_aside=7
        )
    assert sorted(catalog_table(spark, locations[1]).read().collect()) == [
        (
            7,
            "F",
            " C ",
            "é",
            datetime.datetime(2024, 2, 2, 9, 30),
            "https://a.example/7",
        ),
        (12, "F", " C ", "é", None, ""),
        (40, "F", " C ", "", None, None),
    ]
    assert sorted(
        line for (line,) in corrupt_records_table(spark, locations[2]).read().collect()
    ) == sorted(invalid_lines)


def test_take_over_imports_dumps_and_runs_next_daily_collection(spark, tmp_path):
    option_specs = {
        1: ("goes on", "2"),
        2: ("goes on", "3"),
        3: ("new", "4"),
        4: ("no url", None),
    }
    history_records = [
        ("202404300001", "goes on"),
        ("202404290004", "no url"),
        ("202404300009", "closed"),
    ]
    history_records += [("202405010003", "overwritten")]
    catalog_lines = [
        dump_line(office, id=str(option_id), api_url=url)
        for option_id, (office, url) in option_specs.items()
    ]
    history_lines = [
        dump_line(
            office, id=doc_id, rundate=f"2024-{doc_id[4:6]}-{doc_id[6:8]}", time_val=1
        )
        for doc_id, office in history_records
    ]
    (tmp_path / "options").write_text("\n".join([*catalog_lines, "cut off"]))
    (tmp_path / "rows").write_text("\n".join(history_lines))
    dumps = DumpLocations(
        *(str(tmp_path / name) for name in ("options", "rows", "unreadable"))
    )
    service = ServiceConfig(
        "https://times.example/", lambda url, headers: body(int(url))
    )
    table_paths = [str(tmp_path / name) for name in ("catalog", "responses", "history")]
    for _ in range(2):
        report = take_over(spark, MAY_1, service, dumps, *table_paths)
        assert (report.catalog, report.history) == (
            ImportCounts(5, 4, 1),
            ImportCounts(4, 4, 0),
        )
        assert report.fetched == [RunCount(MAY_1, "api", options=4, rejects=1)]
        assert sorted(row[2:] for row in report.series.collect()) == [
            ("closed", 0, 1, datetime.date(2024, 4, 30), None, None, "ended"),
            ("goes on", 2, 1, datetime.date(2024, 4, 30), 3.0, "Months", "continued"),
            ("new", 1, 0, None, 4.0, "Months", "started"),
            ("no url", 1, 1, datetime.date(2024, 4, 29), None, None, "rejected"),
        ]


def test_empty_result_diagnosis_matches_traces_for_imported_history(spark):
    next_day = NOON + datetime.timedelta(days=1)
    writes = [
        ("imported", None),
        ("both", None),
        ("both", next_day),
        ("too late", next_day),
    ]
    history_rows = [
        observation(MAY_1, number, 1.0, **labels(form), written_at=written_at)
        for number, (form, written_at) in enumerate(writes)
    ]
    base_request = {"requested_at": NOON, "route": "/results"}
    request_rows = [
        base_request | {"request_id": request_id, "form_names": form}
        for request_id, form in enumerate(dict(writes))
    ]
    history_df = make_df(spark, OBSERVATIONS_SCHEMA, history_rows)
    requests_df = make_df(spark, DASHBOARD_REQUESTS_SCHEMA, request_rows)
    diagnosis_df = dashboard.diagnose_empty_results(
        requests_df, history_df, make_df(spark, OPTIONS_SCHEMA, [])
    )
    assert diagnosis_df.select("request_id", "reason").collect() == [(2, "no_rows_yet")]
    traces_df = dashboard.build_requested_traces(
        dashboard.get_history_requests(requests_df), history_df
    )
    assert sorted(row.request_id for row in traces_df.collect()) == [0, 1]
    summaries = collect_dicts(
        dashboard.summarize_history_as_of_requests(requests_df, history_df).orderBy(
            "request_id"
        )
    )
    assert [(row["visible_rows"], row["visible_series"]) for row in summaries] == [
        (1, 1),
        (1, 1),
        (0, 0),
    ]


def test_collect_saved_reports_outcome_per_file_and_is_idempotent(spark, tmp_path):
    saved_files = {
        "2024-05-01_1_1.json": (body(1).encode(), "superseded"),
        "2024-05-01_1_2.json": (
            body(60, "Days").replace("{", "{\n").encode(),
            "recorded",
        ),
        "2024-05-01_2_3.json": (b"", "rejected"),
        "2024-05-02_2_4.json": (b"\xff", "rejected"),
        "2024-05-01_9_5.json": (body(1).encode(), "unknown_option"),
        "notes.txt": (b"hello", "misnamed"),
    }
    (tmp_path / "saved").mkdir()
    for name, (content, _) in saved_files.items():
        (tmp_path / "saved" / name).write_bytes(content)
    catalog_path = write(tmp_path / "catalog", OPTIONS_SCHEMA, [option(1), option(2)])
    payloads_path = str(tmp_path / "payloads")
    history_path = str(tmp_path / "history")
    for _ in range(2):
        report_df = collect_saved(
            spark, str(tmp_path / "saved"), catalog_path, payloads_path, history_path
        )
    outcomes = {row.file.rpartition("/")[2]: row.outcome for row in report_df.collect()}
    assert outcomes == {name: outcome for name, (_, outcome) in saved_files.items()}
    assert payloads_table(spark, payloads_path).read().count() == 5
    assert [
        row.time_val
        for row in history_table(spark, history_path).read().orderBy("id").collect()
    ] == [2.0, None, None]


@pytest.mark.parametrize("arrow_can_open", [True, False])
def test_small_saved_files_are_read_exactly_once_across_multiple_partitions(
    spark, tmp_path, monkeypatch, arrow_can_open
):
    if arrow_can_open:
        monkeypatch.delattr("waitwatch.sources.whole_files._indexed")
    else:
        monkeypatch.setattr(
            "waitwatch.sources.whole_files.quote", lambda path, safe: "unknown://scheme"
        )
    saved_files = {f"2024-05-01_1_{seq}.json": "x" * (seq % 5) for seq in range(200)}
    saved_files |= {
        "a b+c%20#.json": "x",
        "empty b+c%20#.json": "",
        "year=2023/old.json": "x",
    }
    input_dir = tmp_path / "saved 100%"
    (input_dir / "year=2023").mkdir(parents=True)
    for name, content in (
        saved_files | dict.fromkeys([".hidden", "_metadata"], "x")
    ).items():
        (input_dir / name).write_text(content)
    rows = (
        read_saved_responses(spark, str(input_dir))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    expected = [
        (f"file:{input_dir}/{name}", len(content), content)
        for name, content in saved_files.items()
    ]
    assert sorted((row.file, row.size_bytes, row.body) for row in rows) == sorted(
        expected
    )
    assert (
        len({row.task for row in rows if row.body})
        >= spark.sparkContext.defaultParallelism
    )


def test_empty_directory_has_no_saved_responses(spark, tmp_path):
    assert read_saved_responses(spark, str(tmp_path)).isEmpty()
