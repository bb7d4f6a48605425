"""Tests that approximate results stay within their error bounds of the exact values."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import connect_duckdb, points_by_series
from waitwatch.plans.thinning import select_points_to_keep
from waitwatch.queries.quality import series_coverage_counts
from waitwatch.queries.series import duration_quantiles, series_thinning

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
TOLERANCE = 0.25
EPSILON = 1e-9
LINES = st.dictionaries(
    st.integers(0, 60), st.integers(-8, 8).map(lambda step: step / 8), min_size=1
)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_downsampled(days, values, kept_indices):
    def max_interpolation_error(start, end):
        slope = (values[end] - values[start]) / (days[end] - days[start])
        return max(
            abs(values[start] + slope * (days[index] - days[start]) - values[index])
            for index in range(start, end)
        )

    assert kept_indices == sorted(set(kept_indices))
    assert (kept_indices[0], kept_indices[-1]) == (0, len(days) - 1)
    assert all(
        max_interpolation_error(start, end) <= TOLERANCE + EPSILON
        for start, end in pairwise(kept_indices)
    )
    assert all(
        max_interpolation_error(start, end) > TOLERANCE
        for start, end in zip(kept_indices, kept_indices[2:])
    )


@settings(max_examples=500, derandomize=True, database=None)
@given(st.lists(LINES, min_size=1, max_size=3))
def test_downsampling_stays_within_tolerance_without_redundant_points(lines):
    days, values = np.array(
        [point for line in lines for point in sorted(line.items())]
    ).T
    lengths = np.array([len(line) for line in lines])
    keep_mask = select_points_to_keep(days, values, lengths, TOLERANCE)
    for start, end in pairwise([0, *lengths.cumsum()]):
        assert_downsampled(
            days[start:end],
            values[start:end],
            np.flatnonzero(keep_mask[start:end]).tolist(),
        )


def test_every_series_is_downsampled(spark, data_dir):
    downsampled = {}
    for *series, day, value in series_thinning(spark, data_dir).collect():
        downsampled.setdefault(tuple(series), []).append((day, value))
    points = points_by_series(data_dir)
    assert downsampled.keys() == points.keys()
    for series, line in points.items():
        kept_indices = sorted(
            list(line.items()).index(point) for point in downsampled[series]
        )
        assert_downsampled(
            [day.toordinal() for day in line], list(line.values()), kept_indices
        )


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    values_by_form = dict(
        connect_duckdb(data_dir)
        .sql(
            "SELECT form_key, list(time_val ORDER BY time_val) FROM observations "
            "WHERE time_units = 'Months' AND isfinite(time_val) GROUP BY ROLLUP (form_key)"
        )
        .fetchall()
    )
    rows = duration_quantiles(spark, data_dir).collect()
    assert len(rows) == len(values_by_form)
    for row in rows:
        values = values_by_form[row.form_key]
        assert row.readings == len(values)
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(values, row[name]) + 1, bisect_right(values, row[name]) + 1
            )
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.002 * len(values) + 1
            )


def test_distinct_series_counts_are_within_tolerance(spark, data_dir):
    exact_counts = (
        connect_duckdb(data_dir)
        .sql(
            "SELECT week, count(*), count(DISTINCT series), count(DISTINCT series) FILTER (form_result_msg IS NOT NULL) "
            "FROM (SELECT *, date_trunc('week', rundate)::DATE AS week, [form_key, category_key, office_key] AS series "
            "FROM observations) GROUP BY ROLLUP (week)"
        )
        .fetchall()
    )
    estimates = {
        week: counts
        for week, *counts in series_coverage_counts(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for week, row_count, *series_counts in exact_counts:
        assert estimates[week][0] == row_count
        assert estimates[week][1:] == pytest.approx(series_counts, rel=0.03)
