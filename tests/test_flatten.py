"""Tests for schemaless flattening against a pure-Python reference. The edge-case documents are synthetic."""

from __future__ import annotations

import json

import pytest

from tests.compare import assert_same_rows, connect_duckdb
from waitwatch.jobs.flatten import flatten_collection
from waitwatch.operators.leaves import cells
from waitwatch.queries.orders import schemaless_flatten

JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
}
OBJECTS = [
    '{"a": {"b": {"c": 1}}, "Total": 1, "total": "1", "seq": true, "list": [{"x": null}, [2.5], "é"], "none": null}',
    ' {"a": {"b": 2.5}, "Total": 1e3, "total": 1, "list": [], "empty": {}, "": {"": " "}, "`odd` key.": false}\n',
    '{"a": [1], "twice": {"x": 1}, "twice": {"y": 9007199254740993}, "text": "{\\"a\\": 1}"}',
    '{"n":' * 40 + '"deep"' + "}" * 40,
    "{}",
]
NON_OBJECTS = ["", "[{}]", '{"cut": ', "{} {}", "null"]


def leaves(document: dict, prefix: str = "") -> dict:
    values_by_path = {}
    for key, value in document.items():
        values_by_path |= (
            leaves(value, f"{prefix}{key}.")
            if isinstance(value, dict)
            else {prefix + key: value}
        )
    return values_by_path


def reference_leaves(texts: dict[int, str | None]) -> list[tuple]:
    def reject_constant(constant):
        raise ValueError(constant)

    records, types_by_path = [], {}
    for seq, text in texts.items():
        try:
            document = json.loads(text or "", parse_constant=reject_constant)
        except ValueError:
            continue
        for path, value in (
            leaves(document).items() if isinstance(document, dict) else ()
        ):
            if value is not None:
                records.append(
                    (
                        seq,
                        path,
                        JSON_TYPE_NAMES[type(value)],
                        float(value) if type(value) is int else value,
                    )
                )
                types_by_path.setdefault(path, set()).add(JSON_TYPE_NAMES[type(value)])
    return [
        (
            seq,
            path,
            json_type if len(types_by_path[path]) == 1 else "mixed",
            json_type,
            value,
        )
        for seq, path, json_type, value in records
    ]


def read(rows) -> list[tuple]:
    def get_typed_value(row):
        list_val = None if row.list_json is None else json.loads(row.list_json)
        assert row.list_length == (None if list_val is None else len(list_val))
        (value,) = (
            value
            for value in (row.text_val, row.number_val, row.bool_val, list_val)
            if value is not None
        )
        return JSON_TYPE_NAMES[type(value)], value

    return [
        (row.seq, row.column_name, row.column_type, *get_typed_value(row))
        for row in rows
    ]


def flattened(spark, tmp_path, texts, **options):
    documents_df = spark.createDataFrame(list(enumerate(texts)), "seq long, doc string")
    return flatten_collection(
        documents_df,
        "doc",
        str(tmp_path / "flat"),
        str(tmp_path / "quarantine"),
        **options,
    )


def test_flattens_leaves_to_typed_columns_and_quarantines_non_objects(spark, tmp_path):
    texts = [*OBJECTS, None, *NON_OBJECTS]
    report = flattened(spark, tmp_path, texts)
    assert (report.documents, report.quarantined) == (len(OBJECTS), len(NON_OBJECTS))
    assert sorted(
        row.doc for row in spark.read.parquet(str(tmp_path / "quarantine")).collect()
    ) == sorted(NON_OBJECTS)

    flat_df = spark.read.parquet(str(tmp_path / "flat"))
    expected_types = {
        "a": "variant",
        "a.b": "double",
        "a.b.c": "bigint",
        "Total": "double",
        "total~2": "variant",
    }
    assert (
        expected_types | {"seq": "bigint", "seq~2": "boolean", "none": "string"}
    ).items() <= dict(flat_df.dtypes).items()
    assert [row["twice.y"] for row in flat_df.orderBy("seq").collect()] == [
        None,
        None,
        2**53 + 1,
        None,
        None,
    ]
    assert_same_rows(
        read(cells(flat_df, "seq").collect()), reference_leaves(dict(enumerate(texts)))
    )


@pytest.mark.parametrize(
    ("texts", "count"), [([], 0), (["{}"], 0), (['{"a.b": 1, "a": {"b": 1}}'], 1)]
)
def test_cell_count_for_empty_input_and_colliding_names(spark, tmp_path, texts, count):
    assert cells(flattened(spark, tmp_path, texts).table, "seq").count() == count


def test_exceeding_column_limit_fails_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="over 5 different leaves"):
        flattened(
            spark,
            tmp_path,
            [json.dumps({f"user-{number}": 1}) for number in range(6)],
            most_columns=5,
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_schemaless_flatten_matches_reference_for_both_collections(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    rows = schemaless_flatten(spark, data_dir).collect()
    for collection, source_sql in (
        ("orders", "doc FROM order_requests"),
        ("responses", "body FROM api_payloads"),
    ):
        expected = reference_leaves(
            dict(connect_duckdb(data_dir).sql(f"SELECT seq, {source_sql}").fetchall())
        )
        assert_same_rows(
            read(row for row in rows if row.collection == collection), expected
        )
