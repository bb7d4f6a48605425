"""Edge-case tests that check reports against hand-computed values. All rows are synthetic."""

from __future__ import annotations

import datetime
from itertools import groupby

import pytest

from tests.rows import (
    MAY_1,
    NOON,
    body_with_subtypes,
    make_df,
    labels,
    landed,
    observation,
    option,
    request,
)
from waitwatch import schemas
from waitwatch.plans import (
    catalog,
    comparisons,
    dashboard,
    landing,
    lineage,
    quality,
    series,
)
from waitwatch.plans.order_requests import with_validity
from waitwatch.plans.points import get_daily_points


def day(day_of_may: int) -> datetime.date:
    return MAY_1 + datetime.timedelta(days=day_of_may - 1)


@pytest.fixture
def history(spark):
    """Return a factory that builds a history DataFrame from dicts or ``(day of May, office number, value)`` tuples."""

    def build(*rows):
        records = [
            row if isinstance(row, dict) else observation(day(row[0]), *row[1:])
            for row in rows
        ]
        return make_df(spark, schemas.OBSERVATIONS_SCHEMA, records)

    return build


def collect_sorted(df, *columns):
    return sorted(tuple(row) for row in df.select(*columns).collect())


def test_value_periods_split_on_value_changes_but_not_on_gaps(history):
    periods_df = series.value_periods(
        get_daily_points(history((1, 1, 2.0), (9, 1, 2.0), (10, 1, 3.0), (11, 1, 2.0)))
    )
    assert collect_sorted(
        periods_df, "valid_from", "last_seen", "valid_to", "points"
    ) == [
        (day(1), day(9), day(10), 2),
        (day(10), day(10), day(11), 1),
        (day(11), day(11), None, 1),
    ]


def test_rolling_window_includes_29_preceding_days(history):
    stats_df = series.compute_rolling_stats(
        get_daily_points(history((1, 1, 1.0), (30, 1, 3.0), (31, 1, 8.0)))
    )
    assert collect_sorted(stats_df, "rundate", "points", "mean_val") == [
        (day(1), 1, 1.0),
        (day(30), 2, 2.0),
        (day(31), 2, 5.5),
    ]


def test_office_ranking_allows_ties_and_excludes_points_older_than_a_week(history):
    ranking_df = comparisons.office_ranking(
        history((9, 1, 2.0), (2, 2, 2.0), (9, 3, 5.0), (9, 4, 7.0), (1, 5, 1.0))
    )
    assert collect_sorted(ranking_df, "speed_rank", "offices", "median_val") == [
        (rank, 4, 3.5) for rank in (1, 1, 3, 4)
    ]


def test_monthly_rollup_weights_points_equally(history):
    rollup_df = comparisons.monthly_rollup(
        get_daily_points(history((1, 1, 1.0), (31, 1, 2.0), (31, 2, 6.0), (32, 2, 9.0)))
    )
    overall = collect_sorted(
        rollup_df.filter("level = 'all'"), "month_start", "points", "mean_val"
    )
    assert overall == [(day(1), 3, 3.0), (day(32), 1, 9.0)]


def test_collection_gaps_count_days_without_a_run(history):
    gaps_df = quality.find_collection_gaps(
        history((1, 1, 1.0), (2, 1, None), (6, 1, 1.0), (4, 2, 1.0))
    )
    assert collect_sorted(
        gaps_df, "gap_start", "gap_end", "missed_days", "days_without_run"
    ) == [(day(3), day(5), 3, 2)]


def test_reject_streak_requires_three_failed_days_and_ignores_missing_days(history):
    rows = [
        (1, 1, None),
        (2, 1, None),
        (3, 1, 1.0),
        (4, 1, None),
        (7, 1, None),
        (8, 1, None),
    ]
    streaks_df = quality.find_reject_streaks(history(*rows))
    assert collect_sorted(
        streaks_df, "first_date", "last_date", "failed_days", "ongoing"
    ) == [(day(4), day(8), 3, True)]


def test_lag_and_backlog_count_only_valid_dates_in_supported_formats(history):
    date_strings = [
        "2024-04-21",
        "May 3, 2024",
        None,
        "",
        "2024-02-30",
        "may 3, 2024",
        " 2024-04-21",
    ]
    date_fields = [
        dict.fromkeys(("publication_date", "service_request_date"), text)
        for text in date_strings
    ]
    history_df = history(
        *(
            observation(MAY_1, number, 1.0, **overrides)
            for number, overrides in enumerate(date_fields)
        )
    )
    assert quality.compute_service_request_backlog(history_df).first()[1:] == (
        MAY_1,
        2,
        1,
        4,
        -2,
        4.0,
        10,
    )
    assert quality.compute_publication_lag(history_df).first()[1:] == (
        MAY_1,
        2,
        1,
        4,
        4.0,
        10,
    )


def test_option_id_history_merges_runs_of_skewed_key_across_tasks(history, as_if_large):
    offices = ["A"] * 150 + ["B"] + ["A"] * 49
    rows = [
        observation(day(n), 1, 1.0, id=f"{n:03d}", office_key=office)
        for n, office in enumerate(offices, 1)
    ]
    versions_df = lineage.option_id_history(history(*rows))
    assert collect_sorted(
        versions_df, "version_no", "office_key", "first_date", "last_date", "row_count"
    ) == [
        (1, "A", day(1), day(150), 150),
        (2, "B", day(151), day(151), 1),
        (3, "A", day(152), day(200), 49),
    ]


ORDERLY_LABELS = {
    "0001": [
        (1, "A"),
        (31, "A"),
        (32, "A"),
        (40, "B"),
        (41, "C"),
        (100, "C"),
        (101, "A"),
    ],
    "1": [(None, "A"), (1, "A"), (2, None), (35, None), (36, "")],
    "": [(5, "A"), (5, "A"), (6, "B")],
}
MIXED_LABELS = {
    "0002": [(-3, "A"), (1, "A"), (2, "B"), (3, "C"), (4, "A"), (32, "A"), (70, "B")],
    "0003": [(1, "B"), (2, "A"), (2, "B"), (3, "A"), (40, "B"), (40, "A"), (41, "A")],
    "0004": [(None, "B"), (None, None), (None, "B"), (1, "B")],
    None: [(1, "A"), (2, None), (3, "A"), (70, "A")],
}


@pytest.mark.parametrize("copies", [1, 2])
@pytest.mark.parametrize(
    "offices", [{}, ORDERLY_LABELS, ORDERLY_LABELS | MIXED_LABELS], ids=len
)
def test_option_id_history_matches_reference_with_nulls_ties_and_duplicates(
    history, as_if_large, offices, copies
):
    rows, expected = [], []
    for option_id, entries in offices.items():
        dated_offices = [
            (None if n is None else day(n), office) for n, office in entries
        ]
        for index, (rundate, office) in enumerate(dated_offices):
            row_id = None if option_id is None else f"{index:08d}{option_id}"
            rows.append({"id": row_id, "rundate": rundate} | labels(office=office))
        for version, (office, group) in enumerate(
            groupby(dated_offices, lambda row: row[1]), 1
        ):
            days = [rundate for rundate, _ in group]
            expected.append(
                (
                    option_id,
                    version,
                    *labels(office=office).values(),
                    days[0],
                    days[-1],
                    len(days) * copies,
                )
            )
    versions_df = lineage.option_id_history(history(*reversed(rows * copies)))
    assert sorted(map(tuple, versions_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_units_other_than_months_are_reported_as_unconverted(history):
    readings = [
        (1, 1.0, "Years"),
        (2, 2.0, "Years"),
        (3, 3.0, "Months"),
        (4, 4.0, "months"),
        (5, float("nan"), "weeks"),
    ]
    history_df = history(
        *(observation(day(n), 1, value, time_units=unit) for n, value, unit in readings)
    )
    actual = collect_sorted(
        dashboard.find_unconverted_series(history_df),
        "time_units",
        "row_count",
        "latest_val",
        "months_rows",
    )
    assert actual == [("Years", 2, 2.0, 1), ("months", 1, 4.0, 1)]


def test_empty_result_diagnosis_returns_first_matching_reason(spark, history):
    form_names = [
        "F-1 | Form",
        "G | New",
        " F-1 | Form\t",
        "f-1 | form",
        " g",
        "F-1 |",
        " ",
        None,
    ]
    requests = [
        {"request_id": n, "route": "/results", "requested_at": NOON, "form_names": name}
        for n, name in enumerate(form_names)
    ]
    options_df = make_df(
        spark,
        schemas.OPTIONS_SCHEMA,
        [option(1, **labels(form)) for form in ("G | New", "G | Newer")],
    )
    history_df = history(observation(MAY_1, 1, None, written_at=NOON))
    diagnoses_df = dashboard.diagnose_empty_results(
        make_df(spark, schemas.DASHBOARD_REQUESTS_SCHEMA, requests),
        history_df,
        options_df,
    )
    assert collect_sorted(diagnoses_df, "request_id", "reason", "matching_forms") == [
        (1, "no_rows_yet", ["G | New"]),
        (2, "padding", ["F-1 | Form"]),
        (3, "wrong_case", ["F-1 | Form"]),
        (4, "code_only", ["G | New", "G | Newer"]),
        (5, "unknown_form", []),
        (6, "no_form", []),
        (7, "no_form", []),
    ]


def test_range_conversion_matches_collector_rules(spark):
    raw_ranges = [
        (2.5, "Weeks"),
        ("2.5", "Weeks"),
        ("30", "Days"),
        ("soon", "Days"),
        ("2.5", "Years"),
        (None, "Years"),
    ]
    content = body_with_subtypes(
        {"range": [{"value": value, "unit": unit} for value, unit in raw_ranges]}
    )
    ranges_df = landing.convert_ranges(
        make_df(spark, schemas.PAYLOADS_SCHEMA, [landed(1, 1, body=content)])
    )
    assert [
        row[1:]
        for row in collect_sorted(ranges_df, "range_position", "time_val", "time_units")
    ] == [
        (14 / 30, "Months"),
        (None, None),
        (1.0, "Months"),
        (None, None),
        (2.5, "Years"),
        (None, "Years"),
    ]


def test_document_with_trailing_text_is_invalid_even_if_it_mimics_end_marker(spark):
    docs = ['{"subtotal":1}', '{"subtotal":1},"~end of document~"', '{"subtotal":1}]']
    puts_df = make_df(
        spark,
        schemas.ORDER_REQUESTS_SCHEMA,
        [request(seq, "put", "a", "b", doc) for seq, doc in enumerate(docs)],
    )
    assert collect_sorted(with_validity(puts_df), "seq", "valid") == [
        (0, True),
        (1, False),
        (2, False),
    ]


def test_top_movers_require_a_point_in_the_week_up_to_each_date(history):
    on_boundary = [(1, 1, 2.0), (23, 1, 5.0)]
    too_early = [(0, 2, 1.0), (30, 2, 9.0)]
    too_late = [(8, 3, 1.0), (31, 3, 9.0)]
    tied = [(7, 4, 9.0), (8, 4, 1.0), (9, 4, 7.0), (30, 4, 4.0)]
    falling = [(8, 5, 4.0), (30, 5, 3.5)]
    flat = [(8, 6, 4.0), (30, 6, 4.0)]
    ranked_third = [(8, 7, 4.0), (30, 7, 6.0)]
    history_df = history(
        *on_boundary, *too_early, *too_late, *tied, *falling, *flat, *ranked_third
    )
    movers_df = comparisons.top_movers(history_df, day(8), day(30), count=2)
    assert collect_sorted(
        movers_df, "direction", "mover_rank", "office_key", "change_val"
    ) == [
        ("down", 1, "Office 5", -0.5),
        ("up", 1, "Office 1", 3.0),
        ("up", 2, "Office 4", 3.0),
    ]


def test_as_of_summary_includes_rows_written_at_or_before_request_time(spark, history):
    epsilon = datetime.timedelta(microseconds=1)
    written_at = NOON + datetime.timedelta(days=4)
    late_reject = observation(day(1), 2, None, written_at=written_at + epsilon)
    history_df = history(
        *(observation(day(n), 1, 2.0, written_at=written_at) for n in (2, 3)),
        late_reject,
    )
    form = labels()["form_key"]
    cases = [
        (form, written_at - epsilon),
        (form, written_at),
        (form, written_at),
        (form, written_at + epsilon),
        (None, written_at),
    ]
    requests = [
        {
            "request_id": cases.index((name, timestamp)),
            "requested_at": timestamp,
            "route": "/results",
            "form_names": name,
        }
        for name, timestamp in cases
    ]
    requests.append(requests[1] | {"request_id": 9, "route": "/output"})
    summary_df = dashboard.summarize_history_as_of_requests(
        make_df(spark, schemas.DASHBOARD_REQUESTS_SCHEMA, requests), history_df
    )
    assert collect_sorted(
        summary_df,
        "request_id",
        "visible_rows",
        "visible_series",
        "latest_rundate",
        "age_days",
    ) == [
        (0, 0, 0, None, None),
        (1, 2, 1, day(3), 2),
        (3, 3, 2, day(3), 2),
        (4, 0, 0, None, None),
    ]


def test_audit_flags_shared_url_only_between_options_with_different_labels(
    spark, history
):
    duplicates = [option(1, "/a"), option(2, "/a", office_key="Office 1")]
    duplicates_with_own_url = [option(5, "/b"), option(6, "/b", office_key="Office 5")]
    options_df = make_df(
        spark,
        schemas.OPTIONS_SCHEMA,
        [*duplicates, option(3, "/a"), option(4), *duplicates_with_own_url],
    )
    problems_df = catalog.audit(
        options_df, history((1, 1, 2.0), (1, 3, 0.0), (1, 4, None), (1, 5, 2.0))
    )
    assert collect_sorted(problems_df, "option_id", "problem", "other_id") == [
        (1, "shared_url", 3),
        (2, "repeated_labels", 1),
        (2, "shared_url", 3),
        (3, "shared_url", 1),
        (4, "never_timed", None),
        (4, "no_url", None),
        (6, "repeated_labels", 5),
    ]


def test_catalog_diff_matches_exact_labels_and_compares_smallest_ids(spark):
    def make_catalog(*offices):
        return make_df(
            spark,
            schemas.OPTIONS_SCHEMA,
            [option(n, office_key=office) for n, office in enumerate(offices, 1)],
        )

    changes_df = catalog.diff_rebuilt_catalog(
        make_catalog("A", "B", "C", "A"), make_catalog("A", "A", "c", "B")
    )
    assert collect_sorted(changes_df, "office_key", "old_id", "new_id", "change") == [
        ("A", 1, 1, "unchanged"),
        ("B", 2, 4, "renumbered"),
        ("C", 3, None, "removed"),
        ("c", None, 3, "added"),
    ]


def test_collectors_agree_only_within_tolerance_and_with_same_unit(history):
    pairs = [(2.0, 2 + 5e-10), (2.0, 2 + 2e-9), (None, None), (None, 2.0), (2.0, None)]
    api_rows, page_rows = (
        [(1, number, pair[side]) for number, pair in enumerate(pairs)]
        for side in (0, 1)
    )
    api_rows += [(1, 5, 2.0), (1, 6, None)]
    page_rows += [observation(day(1), 5, 2.0, time_units="months"), (1, 7, 2.0)]
    statuses = collect_sorted(
        landing.reconcile_collectors(history(*api_rows), history(*page_rows)),
        "id",
        "status",
    )
    expected = "agree differ both_rejected api_rejected page_rejected differ api_only page_only"
    assert [status for _, status in statuses] == expected.split()


def test_change_feed_excludes_unchanged_rows(history):
    pairs = [(2.0, 2 + 5e-10), (None, None), (2.0, 2 + 2e-9), (None, 2.0), (2.0, None)]
    stored, collected = (
        [(1, number, pair[side]) for number, pair in enumerate(pairs)]
        for side in (0, 1)
    )
    stored += [(1, 5, 2.0), (1, 6, 2.0)]
    collected += [observation(day(1), 5, 2.0, publication_date=""), (1, 7, None)]
    changes = collect_sorted(
        landing.build_change_feed(history(*collected), history(*stored)), "id", "change"
    )
    expected = {2: "updated", 3: "repaired", 4: "broken", 5: "updated", 7: "inserted"}
    assert {int(row_id[8:]): change for row_id, change in changes} == expected
