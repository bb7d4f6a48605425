"""Test the models against reference solutions and held-out data, and check for data leakage."""

from __future__ import annotations

import datetime
import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests import odd_data
from tests.compare import assert_same_rows, connect_duckdb, points_by_series
from tests.rows import MAY_1, make_df, labels, observation, option
from waitwatch.models import causes, estimates, forecast, risk, shapes
from waitwatch.queries import models
from waitwatch.queries.models import CUTOFF, PROFILE_MONTHS
from waitwatch.schemas import OBSERVATIONS_SCHEMA, OPTIONS_SCHEMA
from waitwatch.sources.datasets import read_dataset
from waitwatch.storage import stage

DAY = datetime.timedelta(days=1)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_by_series(df):
    rows = df.collect()
    by_series = {tuple(row[:3]): row for row in rows}
    assert len(by_series) == len(rows)
    return by_series


def latest_values(data_dir):
    return {
        series: points[max(points)]
        for series, points in points_by_series(data_dir).items()
    }


def least_squares_factors(data_dir):
    log_values = {
        series: math.log(value)
        for series, value in latest_values(data_dir).items()
        if value > 0
    }
    offices = sorted({series[2] for series in log_values})
    categories = sorted({series[:2] for series in log_values})
    office_one_hot = np.array(
        [[series[2] == office for office in offices] for series in log_values], float
    )
    category_one_hot = np.array(
        [[series[:2] == category for category in categories] for series in log_values],
        float,
    )
    design = np.block(
        [
            [office_one_hot, category_one_hot],
            [math.sqrt(0.1) * office_one_hot, 0 * category_one_hot],
        ]
    )
    solution = np.linalg.lstsq(design, [*log_values.values(), *[0] * len(log_values)])[
        0
    ]
    return list(
        zip(
            offices,
            office_one_hot.sum(axis=0).astype(int).tolist(),
            np.exp(solution).tolist(),
        )
    )


def test_slowdown_factors_match_least_squares_solution(spark, data_dir):
    assert_same_rows(
        models.office_slowdown_factors(spark, data_dir).collect(),
        least_squares_factors(data_dir),
    )


def test_damping_fit_includes_oldest_rows(spark):
    """The only trend runs from December to January, and it continues undamped."""
    days = [datetime.date(2023, 12, 3) + 28 * step * DAY for step in range(3)]
    history = make_df(
        spark,
        OBSERVATIONS_SCHEMA,
        [observation(day, 1, 4.0 + step) for step, day in enumerate(days)],
    )
    assert (
        forecast.fit_damping(forecast.compute_weekly_levels(history, CUTOFF), horizon=4)
        == 1
    )


def test_forecasts_cover_active_series_and_are_finite_and_non_negative(spark, data_dir):
    forecasts = group_by_series(models.duration_forecast(spark, data_dir))
    expected = {}
    for series, points in points_by_series(data_dir).items():
        if last_week := [day for day in points if CUTOFF - 6 * DAY <= day <= CUTOFF]:
            expected[series] = (points[max(last_week)], points.get(CUTOFF + 28 * DAY))
    assert {
        series: (row.last_val, row.actual_val) for series, row in forecasts.items()
    } == expected
    assert all(0 <= row.forecast_val < math.inf for row in forecasts.values())


def test_forecasts_beat_last_value_baseline_without_leakage(spark, medium_dir):
    observations = read_dataset(spark, medium_dir, "observations")
    forecasts = forecast.forecast(observations, CUTOFF)
    model_mae, baseline_mae = forecasts.selectExpr(
        "avg(abs(forecast_val - actual_val))", "avg(abs(last_val - actual_val))"
    ).first()
    assert model_mae < 0.7 * baseline_mae
    past_only_forecasts = forecast.forecast(
        observations.filter(col("rundate") <= CUTOFF), CUTOFF
    )
    assert_same_rows(
        past_only_forecasts.drop("actual_val").collect(),
        forecasts.drop("actual_val").collect(),
    )


def test_every_row_after_cutoff_gets_a_risk_score(spark, data_dir):
    scores = models.reject_risk_scores(spark, data_dir).collect()
    expected = connect_duckdb(data_dir).sql(
        f"SELECT id, rundate, form_result_msg IS NOT NULL FROM observations WHERE rundate > '{CUTOFF}'"
    )
    assert_same_rows([row[:3] for row in scores], expected.fetchall())
    assert all(0 < row.risk < 1 for row in scores)


def test_risk_scores_beat_base_rate_without_same_day_leakage(spark, medium_dir):
    observations = read_dataset(spark, medium_dir, "observations")
    first_day = CUTOFF + DAY
    outage_day = CUTOFF + 10 * DAY
    (base_rate,) = (
        observations.filter(col("rundate") < first_day)
        .selectExpr("count(form_result_msg) / count(*)")
        .first()
    )
    scores = risk.compute_risk_scores(observations, first_day).collect()
    assert sum((row.risk - row.rejected) ** 2 for row in scores) < 0.6 * sum(
        (base_rate - row.rejected) ** 2 for row in scores
    )

    outage_msg = when(col("rundate") >= outage_day, "outage").otherwise(
        col("form_result_msg")
    )
    outage_scores = risk.compute_risk_scores(
        observations.withColumn("form_result_msg", outage_msg), first_day
    ).collect()
    assert_same_rows(
        *(
            [(row.id, row.risk) for row in rows if row.rundate <= outage_day]
            for rows in (outage_scores, scores)
        )
    )


def test_profiles_are_mean_normalized_monthly_medians(spark, data_dir):
    expected = []
    for series, points in points_by_series(data_dir).items():
        monthly_values = [
            [value for day, value in points.items() if day.replace(day=1) == month]
            for month in PROFILE_MONTHS
        ]
        medians = [statistics.median(values or [0]) for values in monthly_values]
        if min(medians) > 0:
            expected.append(
                (*series, [median / statistics.mean(medians) for median in medians])
            )
    assert expected
    assert_same_rows(
        models.series_shape_clusters(spark, data_dir).drop("cluster_id").collect(),
        expected,
    )


def assert_well_clustered(rows):
    profiles = np.array([row.profile for row in rows])
    cluster_ids = np.array([row.cluster_id for row in rows])
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[cluster_ids == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), cluster_ids]
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.99
    quartiles = np.array_split(
        profiles[np.argsort(profiles[:, -1] - profiles[:, 0])], 4
    )
    assert assigned_distances.sum() < sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum() for quartile in quartiles
    )


def test_clusters_converge_and_beat_quartile_baseline(spark, medium_dir):
    assert_well_clustered(models.series_shape_clusters(spark, medium_dir).collect())


def test_no_cluster_is_empty_when_most_profiles_are_identical(spark):
    profiles = [[1.0, 1.0]] * 400 + [
        [1 - step / 100, 1 + step / 100] for step in range(1, 40)
    ]
    df = spark.createDataFrame(
        list(enumerate(profiles)), "id long, profile array<double>"
    )
    assert_well_clustered(shapes.run_kmeans(df, length=2).collect())


def test_every_option_gets_a_positive_estimate(spark, data_dir):
    actual = group_by_series(models.missing_time_estimates(spark, data_dir))
    known_values = latest_values(data_dir)
    catalog_series = (
        connect_duckdb(data_dir)
        .sql("SELECT DISTINCT form_key, category_key, office_key FROM form_options")
        .fetchall()
    )
    assert {series: row.known_val for series, row in actual.items()} == {
        series: known_values.get(series) for series in catalog_series
    }
    assert all(0 < row.estimate_val < math.inf for row in actual.values())


def test_estimates_beat_median_baseline(spark, medium_dir):
    rows = (
        models.missing_time_estimates(spark, medium_dir)
        .filter("known_val > 0")
        .collect()
    )
    median = statistics.median(row.known_val for row in rows)
    model_error, baseline_error = (
        sum(
            abs(math.log((baseline or row.estimate_val) / row.known_val))
            for row in rows
        )
        for baseline in (None, median)
    )
    assert model_error < 0.5 * baseline_error


def test_estimate_excludes_target_series(spark):
    grid = [labels("F", category, office) for category in "xyz" for office in "pqr"]
    options = make_df(spark, OPTIONS_SCHEMA, [option(1, **grid[0])])

    def estimate(target_value):
        rows = [
            observation(MAY_1, i, float(i) or target_value, **series)
            for i, series in enumerate(grid)
        ]
        return (
            estimates.estimate_processing_times(
                options, make_df(spark, OBSERVATIONS_SCHEMA, rows)
            )
            .first()
            .estimate_val
        )

    assert estimate(900.0) == pytest.approx(estimate(None), rel=1e-12)


# Synthetic messages, some deliberately misspelled. The first in each group is the most frequent.
MESSAGES = {
    "scanner out of order day": [
        "Scanner out of order, day 3",
        "SCANNER OUT OF ORDER!",
        "Scanner out of ordr",
    ],
    "archive is being audited": [
        "Archive is being audited",
        "The archives are being audited now",
    ],
    "verification des dossiers": [
        "Vérification des dossiers",
        "verification du dossier 12",
    ],
    "please try again in a few minutes": ["Please try again in a few minutes"],
    "too few cases": ["Too few cases"],
    "case volume is below the reporting threshold": [
        "Case volume is below the reporting threshold"
    ],
    "see remarks below": ["See remarks below"],
    "contactless filing has been suspended": ["Contactless filing has been suspended"],
    "no text": ["", " … 12 "],
    "休業中": ["休業中"],
}


@pytest.mark.parametrize("cued", [False, True])
def test_causes_are_derived_from_messages_and_cues_merge_languages(spark, cued):
    expected = {
        message: cause for cause, messages in MESSAGES.items() for message in messages
    }
    all_messages = [*expected, *(messages[0] for messages in MESSAGES.values())]
    rejects = [
        observation(MAY_1, i, None, form_result_msg=message)
        for i, message in enumerate(all_messages, 1)
    ]
    cues = (
        spark.createDataFrame(
            [("Audit", "audit"), ("vérif", "audit")], "cue string, cause string"
        )
        if cued
        else None
    )
    actual = causes.classify_reject_messages(
        make_df(spark, OBSERVATIONS_SCHEMA, [observation(MAY_1, 0, 1.0), *rejects]),
        cues,
    ).collect()
    if cued:
        expected |= dict.fromkeys(
            MESSAGES["archive is being audited"]
            + MESSAGES["verification des dossiers"],
            "audit",
        )
    assert sorted((row.form_result_msg, row.cause) for row in actual) == sorted(
        expected.items()
    )
    for row in actual:
        assert row.rejects == all_messages.count(row.form_result_msg)
        assert row.cause_rejects == sum(
            expected[message] == row.cause for message in all_messages
        )


def test_alternating_messages_share_a_cause_without_cues(spark):
    # Synthetic messages: two causes in two languages each, plus four unrelated messages in random order.
    translations = [
        ["closed for repairs"] * 2 + ["wegen umbau zu"],
        ["too few cases"] * 2 + ["dossiers insuffisants"],
    ]
    rng = random.Random(0)
    unrelated = ["loading", "see below", "ask a clerk", "moved"]
    rejects = [
        observation(
            MAY_1 + datetime.timedelta(day),
            i,
            None,
            form_result_msg=rng.choice(messages),
        )
        for i, messages in enumerate([*translations, unrelated] * 3)
        for day in range(30)
    ]
    actual = dict(
        row[:2]
        for row in causes.classify_reject_messages(
            make_df(spark, OBSERVATIONS_SCHEMA, rejects)
        ).collect()
    )
    assert actual == {
        message: group[0] for group in translations for message in group
    } | dict(zip(unrelated, unrelated))


def brute_force_similarity_matrix(texts):
    """Return a boolean matrix of the text pairs whose trigram TF-IDF cosine similarity meets the threshold."""
    term_freqs = [
        Counter(f" {text} "[i : i + 3] for i in range(len(text))) for text in texts
    ]
    doc_freq = Counter(trigram for term_freq in term_freqs for trigram in term_freq)
    trigram_index = {trigram: index for index, trigram in enumerate(doc_freq)}
    vectors = np.zeros((len(texts), len(doc_freq)))
    for vector, term_freq in zip(vectors, term_freqs):
        for trigram, count in term_freq.items():
            idf = 1 + math.log((1 + len(texts)) / (1 + doc_freq[trigram]))
            vector[trigram_index[trigram]] = (1 + math.log(count)) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.round(vectors @ vectors.T, 9) >= causes.MIN_COSINE


def brute_force_causes(texts):
    """Map each text to the alphabetically first one in its connected component, assuming equal weights."""
    texts = sorted(texts)
    is_similar = brute_force_similarity_matrix(texts)
    roots = np.arange(len(texts))
    while (
        (new_roots := np.where(is_similar, roots, len(texts)).min(axis=1)) != roots
    ).any():
        roots = new_roots
    return {text: texts[index] for text, index in zip(texts, roots)}


def test_causes_match_brute_force_on_thousands_of_messages(spark):
    # Triples of synthetic eight-word messages that differ in up to four words, so many pairs are near the threshold.
    rng, messages = random.Random(0), set()
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(400)]
    for _ in range(700):
        words = rng.sample(vocabulary, 8)
        messages |= {
            " ".join(rng.sample(vocabulary, num_changed) + words[num_changed:])
            for num_changed in (0, 1, 4)
        }
    rejects = [
        observation(MAY_1, i, None, form_result_msg=message)
        for i, message in enumerate(messages)
    ]
    actual = causes.classify_reject_messages(
        make_df(spark, OBSERVATIONS_SCHEMA, rejects)
    ).collect()
    expected = brute_force_causes(messages)
    sizes = Counter(expected.values())
    assert len({row.cause for row in actual}) == len(sizes)
    assert sorted((row.form_result_msg, row.cause) for row in actual) == sorted(
        expected.items()
    )
    assert all(row.cause_rejects == sizes[row.cause] for row in actual)


def test_splitting_large_blocks_prunes_most_candidates_and_keeps_all_similar_pairs(
    spark,
):
    # Random tokens, some with a near-duplicate close to the threshold, plus two that share only one trigram.
    rng = random.Random(0)
    tokens = ["".join(rng.choices("abcdefghijkl", k=16)) for _ in range(3000)]
    near_duplicates = [
        token[:offset] + token[offset:][::-1]
        for token, offset in zip(tokens, [8, 9, 10, 11] * 150)
    ]
    texts = sorted({*tokens, *near_duplicates, f"x{'a' * 500}y", f"z{'a' * 500}w"})
    texts_df = spark.createDataFrame(
        list(enumerate(texts)), "id int, wording string"
    ).withColumn("weight", lit(1))
    vectors = stage(causes._vectors(texts_df))
    blocks = causes._filter_mixed_blocks(
        causes._members(vectors).withColumn("group", col("id"))
    )
    split_blocks = causes._split_mixed_blocks(blocks, vectors)
    candidates = (
        causes._generate_cross_group_pairs(split_blocks)
        .select("id", "similar")
        .collect()
    )

    similar_pairs = set(
        map(
            tuple,
            np.argwhere(np.triu(brute_force_similarity_matrix(texts), 1)).tolist(),
        )
    )
    assert (
        len(similar_pairs) > 300 and (len(texts) - 2, len(texts) - 1) in similar_pairs
    )
    assert not split_blocks.filter("block LIKE 'aaa___'").isEmpty()
    assert similar_pairs <= {tuple(sorted(pair)) for pair in candidates}
    assert 5 * len(candidates) < causes._generate_cross_group_pairs(blocks).count()


def test_causes_account_for_every_reject(spark, small_dir):
    expected = connect_duckdb(small_dir).sql(
        "SELECT form_result_msg, count(*) FROM observations WHERE form_result_msg IS NOT NULL GROUP BY 1"
    )
    assert_same_rows(
        models.reject_message_causes(spark, small_dir)
        .select("form_result_msg", "rejects")
        .collect(),
        expected.fetchall(),
    )


@pytest.mark.parametrize(
    "query",
    [
        models.duration_forecast,
        models.reject_risk_scores,
        models.series_shape_clusters,
        models.missing_time_estimates,
        models.office_slowdown_factors,
        models.reject_message_causes,
    ],
)
def test_empty_history_returns_no_rows(spark, tmp_path, query):
    assert query(spark, odd_data.write_data_folder(tmp_path, {})).isEmpty()
