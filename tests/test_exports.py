from __future__ import annotations

import datetime
import json

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import MAY_1, collect_dicts, files, make_df, labels, observation
from waitwatch.jobs import exports
from waitwatch.queries import load_equivalent_sql
from waitwatch.queries.dashboard import series_json_export
from waitwatch.schemas import MONTHLY_EVENTS_SCHEMA, OBSERVATIONS_SCHEMA
from waitwatch.sources import charts
from waitwatch.sources.charts import read_chart
from waitwatch.sources.datasets import read_dataset
from waitwatch.sources.stores import history_table

APRIL_30 = datetime.date(2024, 4, 30)
MAY_2 = datetime.date(2024, 5, 2)


def layout(x_title, y_title):
    return {
        "title": "Result",
        "xaxis": {"title": x_title, "type": "category"},
        "yaxis": {"title": y_title},
    }


def chart(spark, location, key, value):
    return [
        json.loads(line)
        for (line,) in read_chart(spark, str(location), key, value).collect()
    ]


def test_trace_json_matches_series_columns(spark, odd_dir):
    series_df = series_json_export(spark, odd_dir)
    assert_matches_sql(
        series_df.drop("trace_json"), load_equivalent_sql("series_by_key"), odd_dir
    )
    for row in series_df.collect():
        assert json.loads(row.trace_json) == {
            "x": list(map(str, row.x)),
            "y": row.y,
            "name": row.name,
            "type": "line",
        }


def test_chart_is_readable_by_form_key_and_rerun_overwrites_export(spark, tmp_path):
    form = "F/1 | " + "lông'" * 100
    initial_rows = [
        observation(MAY_1, number, 1.0, **labels(f"F-{number}")) for number in range(40)
    ]
    exports.export_history_charts(
        make_df(spark, OBSERVATIONS_SCHEMA, initial_rows), str(tmp_path)
    )
    assert [
        record["form_key"] for record in chart(spark, tmp_path, "form_key", "F-7")
    ] == ["F-7"]

    exports.export_history_charts(
        make_df(
            spark, OBSERVATIONS_SCHEMA, [observation(MAY_1, 1, None, **labels(form))]
        ),
        str(tmp_path),
    )
    trace = {
        "x": ["2024-05-01"],
        "y": [None],
        "name": "Category - Office",
        "type": "line",
    }
    expected = {
        "form_key": form,
        "data": [trace],
        "layout": layout("Dates", "Times (in months)"),
    }
    assert chart(spark, tmp_path, "form_key", form) == [expected]
    assert sum(len(file.read_bytes().splitlines()) for file in files(tmp_path)) == 1


def test_rebuilding_one_chart_preserves_other_charts_in_shard(spark, tmp_path):
    quoted_form = 'it\'s "B"'

    def make_history_df(value):
        return make_df(
            spark,
            OBSERVATIONS_SCHEMA,
            [
                observation(MAY_1, 1, value, **labels(form))
                for form in ("A", quoted_form)
            ],
        )

    exports.export_history_charts(make_history_df(1.0), str(tmp_path), shards=1)
    series_df = exports.export_form_chart(
        make_history_df(2.0), quoted_form, str(tmp_path), shards=1
    )
    assert series_df.select("line_no", "y").collect() == [(1, [2.0])]
    exported = [
        json.loads(line)
        for file in files(tmp_path)
        for line in file.read_text().splitlines()
    ]
    assert sorted(
        (record["form_key"], record["data"][0]["y"]) for record in exported
    ) == [("A", [1.0]), (quoted_form, [2.0])]


def read_exported_lines(location):
    return sorted(
        line
        for file in files(location)
        if file.suffix == ".txt"
        for line in file.read_text().splitlines()
    )


@pytest.fixture
def history(spark, tmp_path):
    """History table where forms A and B each have one series with two points per day, and C has one point on May 1."""
    table = history_table(spark, str(tmp_path / "history"))
    values = [0.1 + 0.2, None, 1e-300, -7.0]
    rows = [
        observation(day, n, values[n], **labels("AB"[n // 2]))
        for day in (APRIL_30, MAY_1)
        for n in range(4)
    ]
    table.append(
        make_df(
            spark,
            OBSERVATIONS_SCHEMA,
            [*rows, observation(MAY_1, 9, 1.0, **labels("C"))],
        )
    )
    return table


def test_refresh_reads_only_changed_partitions_and_matches_full_export(
    spark, history, tmp_path
):
    location = str(tmp_path / "charts")
    assert exports.refresh_history_charts(history, location) == {
        str(APRIL_30),
        str(MAY_1),
    }
    (unchanged_file,) = (
        file for file in files(location) if b'"form_key":"B"' in file.read_bytes()
    )
    updates = [
        observation(MAY_2, 0, 2.0, **labels("A")),
        observation(MAY_1, 9, 3.0, **labels('it\'s "D"')),
    ]
    history.upsert(make_df(spark, OBSERVATIONS_SCHEMA, updates))
    exports.export_history_charts(history.read(), str(tmp_path / "full"))

    for file in files(f"{history.location}/rundate={APRIL_30}"):
        file.write_bytes(b"made-up bytes that no reader accepts")
    assert exports.refresh_history_charts(history, location) == {str(MAY_1), str(MAY_2)}
    assert read_exported_lines(location) == read_exported_lines(tmp_path / "full")
    assert (
        unchanged_file.exists()
        and exports.refresh_history_charts(history, location) == set()
    )


def test_refresh_recovers_from_interrupted_run_and_external_writes(
    spark, history, tmp_path, monkeypatch
):
    location = str(tmp_path / "charts")
    exports.refresh_history_charts(history, location)
    history.upsert(
        make_df(spark, OBSERVATIONS_SCHEMA, [observation(MAY_2, 0, 2.0, **labels("A"))])
    )
    exports.export_history_charts(history.read(), str(tmp_path / "full"))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(charts, "note_sources", None)
        exports.refresh_history_charts(history, location)
    assert exports.refresh_history_charts(history, location) == {str(MAY_2)}
    assert read_exported_lines(location) == read_exported_lines(tmp_path / "full")

    exports.export_form_chart(history.read([str(MAY_2)]), "A", location)
    assert len(exports.refresh_history_charts(history, location)) == 3
    assert read_exported_lines(location) == read_exported_lines(tmp_path / "full")


def test_export_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="it holds notes.txt"):
        exports.export_history_charts(
            make_df(spark, OBSERVATIONS_SCHEMA, []), str(tmp_path)
        )


def test_documents_round_trip_through_json(spark, odd_dir, tmp_path):
    orders_df = read_dataset(spark, odd_dir, "order_store")
    result = exports.export_documents(orders_df, str(tmp_path / "orders"))
    assert result.found == orders_df.count()
    assert_same_rows(collect_dicts(result.rows), collect_dicts(orders_df))
    assert not any(":null" in file.read_text() for file in files(tmp_path))


def test_rejects_export_drops_repaired_records(spark, tmp_path):
    assert (
        exports.export_rejects(
            make_df(spark, OBSERVATIONS_SCHEMA, [observation(MAY_1, 1, None)]),
            str(tmp_path),
        ).count()
        == 1
    )
    assert exports.export_rejects(
        make_df(spark, OBSERVATIONS_SCHEMA, [observation(MAY_1, 1, 2.0)]), str(tmp_path)
    ).isEmpty()
