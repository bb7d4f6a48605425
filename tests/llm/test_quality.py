"""Test text statistics against brute force, MCD fits against NumPy, and quality verdicts against ground-truth labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.corpus import corpus, document, edge_case_documents, generate_text
from waitwatch.llm.quality import evaluate_quality
from waitwatch.llm.robust import chi_square_quantile, fit_mcd


def test_chi_square_quantiles_match_tabulated_values():
    assert [chi_square_quantile(0.975, dof) for dof in (1, 5)] == pytest.approx(
        [5.0239, 12.8325], abs=1e-4
    )


def reference_mcd(points, support, rng):
    """Compute the reweighted 2D MCD estimate from the best of many random starts, sorting all points at each step."""

    def estimate(subset, fraction):
        consistency_factor = fraction / (
            fraction + (1 - fraction) * np.log(1 - fraction)
        )
        return subset.mean(axis=0), consistency_factor * np.cov(
            subset.T, bias=True
        ) + np.eye(2)

    def squared_mahalanobis(mean, covariance):
        return (((points - mean) @ np.linalg.inv(covariance)) * (points - mean)).sum(
            axis=1
        )

    fits = [estimate(rng.choice(points, 3), support) for _ in range(20)]
    for _ in range(15):
        fits = [
            estimate(
                points[
                    np.argsort(squared_mahalanobis(*fit))[: int(support * len(points))]
                ],
                support,
            )
            for fit in fits
        ]
    best_fit = min(fits, key=lambda fit: np.linalg.det(fit[1]))
    return estimate(points[squared_mahalanobis(*best_fit) <= -2 * np.log(0.025)], 0.975)


def test_mcd_fit_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[100.0, 60.0], [60.0, 100.0]])
    inliers = rng.multivariate_normal([50, -20], covariance, 4000)
    outliers = rng.normal([120, -90], 3, (2000, 2))
    x0, x1 = np.rint(np.vstack([inliers, outliers]).T * 16) / 16
    points_df = spark.createDataFrame(pa.table({"x0": x0, "x1": x1})).selectExpr(
        "*", "slice(array(''), 1, 0) AS cohort"
    )
    (fit,) = fit_mcd(points_df, dimensions=2, support=0.6).collect()
    cholesky = np.array([[fit.l0_0, 0], [fit.l1_0, fit.l1_1]])
    assert [fit.m0, fit.m1] == pytest.approx([50, -20], abs=1)
    assert cholesky @ cholesky.T == pytest.approx(covariance, rel=0.2)
    expected_mean, expected_covariance = reference_mcd(
        np.column_stack([x0, x1]), 0.6, rng
    )
    assert [fit.m0, fit.m1] == pytest.approx(expected_mean, abs=0.05)
    assert cholesky @ cholesky.T == pytest.approx(expected_covariance, rel=0.01)


@pytest.fixture(scope="module")
def judged(spark, medium_dir):
    """Return input rows and their quality verdicts.

    The rows cover typical documents, edge cases, texts at the base rule thresholds, rare languages, and a source
    dominated by duplicates of an all-caps text.
    """
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words,
        unique_words[:49],
        unique_words[:25] + ["a"] * 25,
        unique_words[:24] + ["a"] * 26,
        ["a"] * 3,
        ["a"] * 4,
    ]
    rows = [
        *pq.read_table(f"{medium_dir}/documents.parquet").to_pylist(),
        *edge_case_documents(),
        *(
            document(5000 + i, " ".join(words))
            for i, words in enumerate(boundary_cases)
        ),
        *(
            document(6000 + i, generate_text(i, 100 + i), "xx", "flooded")
            for i in range(40)
        ),
        *(
            document(7000 + i, generate_text(1, 100).upper(), "xx", "flooded")
            for i in range(200)
        ),
        *(
            document(8000 + i, generate_text(i, 200 + i), "rare", f"site {i % 2}")
            for i in range(4)
        ),
        document(8004, generate_text(4, 200).replace(" ", "### "), "rare", "site 0"),
        document(8005, generate_text(5, 200).upper(), "unique"),
    ]
    return rows, evaluate_quality(corpus(spark, rows)).collect()


def test_statistics_and_base_rules_match_brute_force(judged):
    rows, verdicts = judged
    expected = []
    for row in rows:
        stats = brute.text_statistics(row["text"])
        base_failed = (
            stats["n_words"] < 50 or 2 * stats["n_repeat_words"] > stats["n_words"]
        )
        expected.append({"doc_id": row["doc_id"], **stats, "base_failed": base_failed})
    assert_same_rows(
        [{column: verdict[column] for column in expected[0]} for verdict in verdicts],
        expected,
    )
    assert not any(verdict.kept for verdict in verdicts if verdict.base_failed)


def test_verdicts_match_ground_truth_labels(judged, medium_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    }
    scored_verdicts = [
        verdict
        for verdict in judged[1]
        if verdict.doc_id in labels and not verdict.base_failed
    ]
    assert (
        np.mean(
            [verdict.kept for verdict in scored_verdicts if labels[verdict.doc_id] == 1]
        )
        > 0.99
    )
    assert (
        np.mean(
            [verdict.kept for verdict in scored_verdicts if labels[verdict.doc_id] == 0]
        )
        < 0.05
    )


def test_mass_duplicates_do_not_skew_quality_baseline(judged):
    kept_ids = {verdict.doc_id for verdict in judged[1] if verdict.kept}
    assert kept_ids & set(range(6000, 8000)) == set(range(6000, 6040))


def test_rejects_low_quality_documents_in_rare_languages(judged):
    kept_by_id = {verdict.doc_id: verdict.kept for verdict in judged[1]}
    assert [kept_by_id[doc_id] for doc_id in range(8000, 8006)] == [True] * 4 + [
        False
    ] * 2
    assert all(
        verdict.base_failed or verdict.distance is not None for verdict in judged[1]
    )


def test_duplicate_lines_and_repeated_words_independently_cause_rejection(spark):
    # Use synthetic words of equal length so that the texts differ only in their repetition.
    words = [f"w{i:03}" for i in range(400)]
    duplicate_lines = "\n".join([" ".join(words), *["read more"] * 12])
    repeated_words = " ".join(words[:300] + words[:96])
    few_repeats = "\n".join(
        " ".join(words[start : start + 10]) for start in (*range(0, 300, 10), 0, 50)
    )
    baseline_texts = [" ".join(words[: 100 + i]) for i in range(60)]
    texts = [duplicate_lines, repeated_words, few_repeats, *baseline_texts]
    rows = [document(doc_id, text) for doc_id, text in enumerate(texts)]
    verdicts = evaluate_quality(corpus(spark, rows)).collect()
    assert not any(verdict.base_failed for verdict in verdicts)
    assert {verdict.doc_id for verdict in verdicts if not verdict.kept} == {0, 1}
