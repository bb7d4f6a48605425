"""Test product quantization with distance-bound pruning against brute-force k-means."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm import brute
from waitwatch.llm.adaptive_bounds import (
    Bounds,
    choose_bound_count,
    to_bfloat16,
    from_bfloat16,
)
from waitwatch.llm.vector_codes import QuantizerConfig, compress_vectors

SCHEMA = "row long, vec_id long, embedding array<double>, near string, error string"


def compress_rows(spark, rows, config):
    df = spark.createDataFrame(
        [(i, *row, "mine", "mine") for i, row in enumerate(rows)], SCHEMA
    )
    return compress_vectors(df, config, carried=["row", "near", "error"])


def assert_matches_brute_force(compression, vectors, config):
    rows = compression.codes.orderBy("row").collect()
    actual = (
        [row.code for row in rows],
        [row.error for row in rows],
        compression.codebooks.ravel().tolist(),
    )
    assert actual == brute.product_quantize(vectors, config.entries, config.rounds)
    assert {row.near for row in rows} == {"mine"}


@pytest.mark.parametrize("extent", [3, 1000, 1 << 28])
def test_bounds_stay_valid_and_assignments_match_argmin_as_centroids_move(extent):
    rng = np.random.default_rng(extent)
    points, centroids = (
        rng.integers(-extent, extent, (count, 3)) for count in (2000, 40)
    )
    bounds = Bounds.measured(points, centroids, 8)
    outcomes = set()
    for n_bounds in (8, 3, 1, 6, 40, 40, 12, 12, 5):
        prev_centroids = centroids
        centroids = prev_centroids + rng.integers(-1, 2, prev_centroids.shape) * (
            rng.random((40, 1)) < 0.3
        ) * max(extent // 9, 1)
        stored_bounds = Bounds(bounds.near, from_bfloat16(to_bfloat16(bounds.lower)))
        bounds, failed_counts = (
            stored_bounds.loosened(prev_centroids, centroids)
            .resized(n_bounds)
            .reassigned(points, centroids)
        )
        outcomes |= {
            "settled" if not count else "searched" if count == n_bounds else "verified"
            for count in failed_counts
        }

        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (bounds.near[:, 0] == squared_distances.argmin(axis=1)).all()
        remaining_distances = np.sqrt(squared_distances)
        for centroid_ids, lower_bounds in zip(bounds.near.T, bounds.lower.T):
            remaining_distances[np.arange(len(points)), centroid_ids] = np.inf
            assert (lower_bounds <= remaining_distances.min(axis=1)).all()
    assert outcomes == {"settled", "verified", "searched"}


def test_bound_count_adapts_to_usage():
    assert [
        choose_bound_count(np.array(counts))
        for counts in ([9, 0, 0, 0, 1], [5, 2, 2, 1, 1], [0, 0, 9])
    ] == [2, 6, 2]


def test_codes_match_brute_force_k_means_while_pruning_most_searches(spark):
    rng = np.random.default_rng(0)
    config = QuantizerConfig(entries=64, rounds=7)
    vectors = (
        rng.normal(size=(64, 12))[np.arange(5000) % 64] + rng.normal(0, 0.2, (5000, 12))
    ).tolist()
    compression = compress_rows(spark, enumerate(vectors), config)
    assert_matches_brute_force(compression, vectors, config)
    first_round, *_, last_round = compression.rounds
    assert (first_round.bounds, first_round.searched) == (32, 20_000)
    assert (
        last_round.bounds < 16
        and last_round.settled > last_round.verified > last_round.searched
    )


def test_drops_invalid_vectors_pads_valid_ones_and_decodes_codes_to_centroids(spark):
    typical_vector = [0.5, -0.25, 0.0, -1e-9, 2.0]
    large_vector = [150_000.0, -150_000.0, 1.0, 0.0, 3.0]
    valid_rows = [
        (-3, typical_vector),
        (1, [0.0] * 5),
        (1, typical_vector),
        (1, typical_vector),
        (2, large_vector),
        (None, [1.0] * 5),
    ]
    invalid_values = [None, math.nan, math.inf, -math.inf, 1e30]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 100_000,
        *([value, *typical_vector[1:]] for value in invalid_values),
    ]
    rows = [*valid_rows, *((0, vector) for vector in invalid_vectors)]
    vectors = [vector for _, vector in valid_rows]
    small_config = QuantizerConfig(entries=2, rounds=2)
    assert_matches_brute_force(
        compress_rows(spark, rows, small_config), vectors, small_config
    )

    lossless = compress_rows(spark, rows, QuantizerConfig(rounds=1))
    decoded = [
        vector
        for (vector,) in lossless.codes.orderBy("row")
        .select(lossless.decoded())
        .collect()
    ]
    assert decoded == (np.floor(np.array(vectors) * 1024) / 1024).tolist()


def test_encodes_new_vectors_to_nearest_centroids_and_decodes_missing_codes_to_null(
    spark,
):
    train_vectors, new_vectors = np.random.default_rng(0).normal(size=(2, 50, 8))
    compression = compress_rows(
        spark, enumerate(train_vectors.tolist()), QuantizerConfig(entries=8, rounds=1)
    )
    df = spark.createDataFrame(
        enumerate([*new_vectors.tolist(), None, [1.0]]),
        "vec_id long, embedding array<double>",
    )
    encoded_df = df.join(compression.encode(df), "vec_id", "left")
    rows = (
        encoded_df.withColumn("decoded", compression.decoded())
        .orderBy("vec_id")
        .collect()
    )

    squared_distances = (
        (np.floor(new_vectors * 1024).reshape(50, 4, 1, 2) - compression.codebooks) ** 2
    ).sum(axis=3)
    nearest = squared_distances.argmin(axis=2)
    reconstructed = compression.codebooks[np.arange(4), nearest].reshape(50, 8) / 1024
    expected = zip(
        map(bytes, nearest.tolist()),
        squared_distances.min(axis=2).sum(axis=1),
        reconstructed.tolist(),
    )
    assert [(row.code, row.error, row.decoded) for row in rows] == [
        *expected,
        *[(None, None, None)] * 2,
    ]
