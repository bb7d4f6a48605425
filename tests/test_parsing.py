"""Test parsing of responses and result texts into observations against hand-computed values.

The responses are synthetic, and some are deliberately malformed.
"""

from __future__ import annotations

import datetime

from pyspark.sql.functions import lit

from tests.rows import (
    body,
    body_with_subtypes,
    collect_dicts,
    make_df,
    labels,
    landed,
    subtype,
)
from waitwatch.operators.json_paths import explode_json_paths
from waitwatch.plans import collect
from waitwatch.schemas import (
    LABELS_SCHEMA,
    LANDED_SCHEMA,
    PAYLOADS_SCHEMA,
    STRING,
    build_schema,
)

REJECT = (None, None, "Something happened")

RESPONSE_CASES = {
    body(13.5): (13.5, "Months", None),
    body("13.5"): (13.5, "Months", None),
    body(6, "Weeks"): (1.4, "Months", None),
    body("6", "Weeks"): (1.4, "Months", None),
    body(2.9, "Weeks"): (0.4666666666666667, "Months", None),
    body(-2.9, "Weeks"): (-0.4666666666666667, "Months", None),
    body(45, "Days"): (1.5, "Months", None),
    body(0.5, "Days"): (0.0, "Months", None),
    body(3e30, "Days"): (3e30 / 30, "Months", None),
    body(2, "Years"): (2.0, "Years", None),
    body(2.5, "weeks"): (2.5, "weeks", None),
    body(2, None): (2.0, None, None),
    body(None): (None, "Months", None),
    body(1).replace('"value": 1,', '"value": 0, "value": 1,'): (1.0, "Months", None),
    body("2.5", "Weeks"): REJECT,
    body(None, "Weeks"): REJECT,
    body("n/a"): REJECT,
    body(True): REJECT,
    body_with_subtypes(subtype(1, range=[{"value": 1, "unit": "Days"}])): REJECT,
    body_with_subtypes(): REJECT,
    body(1) + "x": REJECT,
    "<html>": REJECT,
    None: REJECT,
}

TEXT_CASES = {
    "13.5\nMonths": (13.5, "Months", None),
    "6 Weeks": (1.4, "Months", None),
    "15 Days": (0.5, "Months", None),
    ".5 Months": (0.5, "Months", None),
    "5. Months": (5.0, "Months", None),
    "3 weeks": (3.0, "weeks", None),
    "5 ": (5.0, "", None),
    "See\nnotes": (None, None, "See notes"),
    None: (None, None, ""),
} | {
    text: (None, None, text)
    for text in (
        "2.5 Weeks",
        "5  Months",
        "5 Months ",
        "5",
        "-1 Days",
        "1.2.3 Months",
        "1e3 Days",
        ". Months",
        "٣ Days",
        "",
    )
}


def responses(spark, bodies, **fields):
    rows = [
        landed(seq, 14, body=text) | labels() | fields
        for seq, text in enumerate(bodies)
    ]
    return collect.parse_responses(
        make_df(spark, build_schema(PAYLOADS_SCHEMA, LABELS_SCHEMA), rows)
    )


def outcomes(observations):
    return [
        tuple(row)
        for row in observations.orderBy("seq")
        .select("time_val", "time_units", "form_result_msg")
        .collect()
    ]


def test_parse_responses(spark):
    assert (
        dict(zip(RESPONSE_CASES, outcomes(responses(spark, RESPONSE_CASES))))
        == RESPONSE_CASES
    )


def test_parse_result_texts(spark):
    rows = [
        landed(seq, 14, result_text=text) | labels()
        for seq, text in enumerate(TEXT_CASES)
    ]
    parsed = collect.parse_result_texts(
        make_df(
            spark, build_schema(LANDED_SCHEMA, LABELS_SCHEMA, result_text=STRING), rows
        )
    )
    assert dict(zip(TEXT_CASES, outcomes(parsed))) == TEXT_CASES


def test_week_conversion_multiplies_before_dividing(spark):
    parsed = outcomes(responses(spark, [body(weeks, "Weeks") for weeks in range(1000)]))
    assert [value for value, _, _ in parsed] == [
        weeks * 7.0 / 30.0 for weeks in range(1000)
    ]


def test_rejected_response_keeps_available_dates(spark):
    (row,) = collect_dicts(
        responses(
            spark,
            [
                body_with_subtypes(
                    {"publication_date": "pending", "range": subtype(1)["range"]}
                )
            ],
        )
    )
    assert (
        row["publication_date"],
        row["service_request_date"],
        row["form_result_msg"],
    ) == ("pending", None, REJECT[2])


def test_option_id_is_zero_padded_but_never_truncated(spark):
    day = datetime.date(2022, 12, 25)
    ids = [
        responses(spark, [None], rundate=day, option_id=option_id).first().id
        for option_id in (14, 12345)
    ]
    assert ids == ["202212250014", "2022122512345"]


def test_explode_json_paths_handles_deep_nesting(spark):
    nested_df = spark.range(1).select(
        lit('{"a":' * 200 + "[1, 2]" + "}" * 200).alias("text")
    )
    actual = {tuple(row) for row in explode_json_paths(nested_df, "text").collect()}
    innermost_path = "$" + ".a" * 200
    assert actual == {("$" + ".a" * depth, "object") for depth in range(200)} | {
        (innermost_path, "array"),
        (innermost_path + "[]", "number"),
    }
