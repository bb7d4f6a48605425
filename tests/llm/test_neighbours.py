"""Test nearest-neighbour recall, scores and ranking against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from waitwatch.llm.bucket_search import Cell
from waitwatch.llm.neighbours import LshConfig, find_nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, shard string, score string"


def exact_top_k(vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    return [
        vec_id
        for vec_id in np.argsort(-vectors @ vectors[query_id]).tolist()
        if vec_id != query_id
    ][:k]


def test_query_cost_scales_sublinearly_on_clustered_vectors(spark, monkeypatch):
    n_candidates, bytes_sent = (spark.sparkContext.accumulator(0) for _ in range(2))
    orig_contenders = Cell._contenders
    orig_answer = Cell.answer
    monkeypatch.setattr(
        Cell,
        "_contenders",
        lambda *args: n_candidates.add(len(args[1])) or orig_contenders(*args),
    )
    monkeypatch.setattr(
        Cell,
        "answer",
        lambda *args: bytes_sent.add(args[1].nbytes) or orig_answer(*args),
    )

    def measure_query_cost(n_clusters):
        rng, n_candidates.value, bytes_sent.value = np.random.default_rng(0), 0, 0
        vectors = np.repeat(rng.normal(size=(n_clusters, 32)), 40, axis=0) + rng.normal(
            0, 0.2, (40 * n_clusters, 32)
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        df = spark.createDataFrame(
            pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
        )
        lsh_config = LshConfig(sample_queries=2, cell_values=1 << 19)
        actual = find_nearest_neighbours(
            df, df.filter("vec_id < 1000"), 10, lsh_config
        ).collect()
        ground_truth = {
            query_id: exact_top_k(vectors[:2000], query_id, 10)
            for query_id in range(1000)
        }
        assert (
            len(actual) == 10_000
            and np.mean([row.vec_id in ground_truth[row.query_id] for row in actual])
            >= 0.95
        )
        return np.array([n_candidates.value, bytes_sent.value]) / 1000

    small_cost = measure_query_cost(50)
    large_cost = measure_query_cost(1000)
    assert large_cost[0] < 0.01 * 40_000 and (large_cost < 5 * small_cost).all()


def test_queries_probe_every_split_of_a_skewed_bucket(spark):
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [
            np.ones((300, 8)),
            1 + rng.normal(0, 1e-6, (600, 8)),
            rng.normal(0, 0.5, (300, 8)),
        ]
    )
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(1200), "embedding": list(vectors)})
    )
    result_df = find_nearest_neighbours(
        df,
        df.filter("vec_id % 100 = 0 AND vec_id < 900"),
        5,
        LshConfig(cell_values=3000),
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [
        vec_id
        for query_id in range(0, 900, 100)
        for vec_id in exact_top_k(vectors, query_id, 5)
    ]


def test_maintains_recall_across_cells_for_unnormalized_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.3, (3000, 1))
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(3000), "embedding": list(vectors)})
    )
    actual = find_nearest_neighbours(
        df, df.filter("vec_id % 50 = 0"), 20, LshConfig(cell_values=80_000)
    ).collect()
    assert len(actual) == 60 * 20
    assert [row.score for row in actual] == pytest.approx(
        [vectors[row.query_id] @ vectors[row.vec_id] for row in actual]
    )
    ground_truth = {
        query_id: exact_top_k(vectors, query_id, 20) for query_id in range(0, 3000, 50)
    }
    assert np.mean([row.vec_id in ground_truth[row.query_id] for row in actual]) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (4, [-1e30, 0.0]),
        (6, [9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [7.0, 0.0])]
    df = spark.createDataFrame([(*row, "mine", "mine") for row in rows], SCHEMA)
    actual = find_nearest_neighbours(
        df, df.filter("vec_id IS NULL OR vec_id NOT IN (3, 4, 5)"), 20
    ).collect()
    assert sorted(row[:3] for row in actual) == [(0, 1, 3), (0, 2, 5), (0, 3, 4)]


def test_empty_input_returns_no_neighbours(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert not find_nearest_neighbours(df, df, 20).collect()
