from __future__ import annotations

import datetime

import pytest

from tests.compare import assert_matches_sql
from tests.rows import body, landed, write
from waitwatch import cli
from waitwatch.queries import load_equivalent_sql
from waitwatch.queries.dashboard import FORM
from waitwatch.schemas import PAYLOADS_SCHEMA


@pytest.fixture
def waitwatch(spark, small_dir, tmp_path, capsys):
    """Return a CLI runner that expands the ``{data}`` and ``{tmp}`` path placeholders and returns stdout."""

    def run(command: str, *extra_args: str) -> str:
        args = [arg.format(data=small_dir, tmp=tmp_path) for arg in command.split()]
        cli.run(spark, cli.build_parser().parse_args([*args, *extra_args]))
        return capsys.readouterr().out

    return run


def test_end_to_end_from_stored_pages_to_chart(waitwatch, tmp_path):
    waitwatch(
        "build-catalog --pages {data}/option_pages.parquet --catalog {tmp}/catalog"
    )
    waitwatch(
        "enrich-urls --capture {data}/request_log.parquet --catalog {tmp}/catalog"
    )
    waitwatch(
        "daily-run --date 2024-05-22 --referer https://times.example/ --capture {data}/request_log.parquet "
        "--catalog {tmp}/catalog --responses {tmp}/responses --history {tmp}/history"
    )
    waitwatch(
        "collect --date 2024-05-02 --payloads {data}/api_payloads.parquet "
        "--catalog {tmp}/catalog --history {tmp}/history"
    )
    waitwatch("export-charts --history {tmp}/history --charts {tmp}/charts")

    assert FORM in waitwatch("history --history {tmp}/history")
    output = waitwatch("history --history {tmp}/history --form", FORM)
    assert output.index("2024-05-02") < output.index("2024-05-22")
    assert any(
        FORM in file.read_text() for file in tmp_path.glob("charts/shard=*/part-*")
    )
    assert "Times (in months)" in waitwatch(
        "chart --history {tmp}/history --charts {tmp}/charts --form", FORM
    )


def test_load_update_and_query_orders(waitwatch):
    waitwatch(
        "load orders --source {data}/order_store.parquet --table {tmp}/orders --buckets 2"
    )
    waitwatch(
        "apply-orders --orders {tmp}/orders --buckets 2 "
        "--requests {data}/order_requests.parquet --journal {tmp}/journal"
    )
    assert "acct-1" in waitwatch("orders acct-1 --orders {tmp}/orders")
    waitwatch("expire-orders --orders {tmp}/orders --clock 2100-01-01T00:00")
    statement = "SELECT count(ttl) = 0 AND count(*) > 0 AS expired FROM o WHERE partition_key != :account"
    assert "true" in waitwatch(
        "sql --collection o={tmp}/orders --parameter account=acct-1", statement
    )


def test_impact_prints_verdicts_with_actor_filter_and_rows_without_it(waitwatch):
    assert "verdict" in waitwatch(
        "impact orvaneth --actor COP --events {data}/central_results.parquet"
    )
    assert "ORVANETH" in waitwatch(
        "impact orvaneth --events {data}/central_results.parquet"
    )


@pytest.mark.parametrize(
    ("line", "query"),
    [
        ("query first_row --data {data}", "first_row"),
        (
            "watch-health --payloads {data}/api_payloads.parquet --state {tmp}/state",
            "stream_fetch_health",
        ),
    ],
)
def test_output_option_writes_full_report(
    spark, waitwatch, small_dir, tmp_path, line, query
):
    waitwatch(line + " --output {tmp}/result")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        load_equivalent_sql(query),
        small_dir,
    )


def test_end_to_end_from_dumps_to_repaired_day_and_chart(waitwatch, tmp_path):
    # Synthetic tracker dumps with one option and one observation.
    labels = '"formKey": "F", "categoryKey": "C", "officeKey": "O"'
    (tmp_path / "options").write_text(
        f'{{"id": "1", {labels}, "source": {{"page": 3}}}}'
    )
    (tmp_path / "rows").write_text(
        f'{{"id": "202405010001", "rundate": "2024-05-01", {labels}, "time_val": 1}}'
    )
    common_args = "--catalog {tmp}/catalog --history {tmp}/history --date 2024-05-02"
    assert "rejected" in waitwatch(
        "take-over --referer https://times.example/ --catalog-dump {tmp}/options --dump {tmp}/rows "
        "--unreadable {tmp}/unreadable --responses {tmp}/responses --rate 5 --attempts 2 "
        + common_args
    )
    write(
        tmp_path / "copy",
        PAYLOADS_SCHEMA,
        [landed(1, 1, datetime.date(2024, 5, 2), body=body(60, "Days"))],
    )
    waitwatch("repair-day --payloads {tmp}/copy " + common_args)
    waitwatch("refresh-charts --history {tmp}/history --charts {tmp}/charts")
    output = waitwatch("chart --charts {tmp}/charts --form F")
    assert '"x":["2024-05-01","2024-05-02"],"y":[1.0,2.0]' in output
    assert "source.page" in waitwatch(
        "flatten --documents {tmp}/options --flat {tmp}/flat --quarantine {tmp}/rest"
    )
