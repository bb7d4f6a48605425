"""Test the subset-sum solver against exhaustive search, and source mixing against hand-computed targets."""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import corpus, document
from waitwatch.llm.knapsack import solve_bounded_subset_sum
from waitwatch.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5), min_size=1, max_size=4),
    st.floats(0, 1),
)
@settings(deadline=None, derandomize=True)
def test_subset_sum_minimizes_distance_to_budget(histogram, budget_fraction):
    lengths, counts = np.array(list(histogram.items())).T
    budget = int(budget_fraction * (lengths @ counts))
    selected = solve_bounded_subset_sum(lengths, counts, budget, seed=0)
    assert ((0 <= selected) & (selected <= counts)).all()
    candidates = product(*(range(count + 1) for count in counts))
    assert abs(lengths @ selected - budget) == min(
        abs(lengths @ candidate - budget) for candidate in candidates
    )


@pytest.mark.parametrize("seed", range(12))
def test_subset_sum_is_optimal_for_large_budgets_with_few_long_documents(seed):
    rng = np.random.default_rng(seed)
    lengths = (
        rng.choice(range(4000, 21_000), 3, replace=False)
        if seed
        else np.array([6909, 17_940, 18_043])
    )
    counts = np.full(3, 30)
    sums = np.unique(np.array(list(product(range(31), repeat=3))) @ lengths)
    for budget in (
        min(1_005_894, sums[-1]),
        *rng.choice(sums, 4),
        *rng.integers(sums[-1], size=4),
    ):
        selected = solve_bounded_subset_sum(lengths, counts, int(budget), seed)
        assert ((0 <= selected) & (selected <= counts)).all()
        assert lengths @ selected == sums[np.argmin(np.abs(sums - budget))]


def test_subset_sum_is_exact_and_proportional_for_trillion_scale_budget():
    lengths = np.arange(50, 3000)
    counts = np.full(2950, 10**6)
    selected = solve_bounded_subset_sum(lengths, counts, 1_234_567_890_123, seed=0)
    assert lengths @ selected == 1_234_567_890_123
    assert np.ptp(selected) < 0.02 * selected.mean()


def test_mix_plan_meets_capped_targets_and_is_deterministic(spark):
    """Of 1,000 words, "a" is capped at 30 and "b" at 0. The other 970 are split 1:1:2 among "Z", "é" and null."""
    sizes = {
        "Z": [10] * 70 + [3] * 30,
        "a": [4, 6],
        "b": [0],
        "é": [1] * 100,
        None: [5] * 20,
    }
    source_texts = [
        (source, " x" * size or None)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    rows = [
        document(i % 200 or None, text, source=source)
        for i, (source, text) in enumerate(source_texts)
    ]
    docs = corpus(spark, rows)
    plan = plan_mix(docs, assign_cyclic_weights(docs)).collect()

    words_by_source = Counter()
    for row in plan:
        words_by_source[row.source] += row.copies * row.size
        assert 0 <= row.copies <= 3 and row.source_size == sum(sizes[row.source])
    # The null source's share of 485 is capped at 300. That raises "é" to 335, which is also capped at 300.
    targets = {"Z": 370, "a": 30, "b": 0, "é": 300, None: 300}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert (words_by_source, len(plan)) == (Counter(targets), len(rows))
    assert Counter(
        plan_mix(docs.repartition(3), assign_cyclic_weights(docs)).collect()
    ) == Counter(plan)


def test_preserves_many_distinct_texts_with_null_ids(spark):
    docs = spark.range(300_000).selectExpr(
        "bigint(NULL) AS doc_id", "concat('text ', id) AS text", "'web' AS source"
    )
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs))
    assert mixed_df.selectExpr("count(*)", "count(DISTINCT text)").first() == (
        300_000,
        300_000,
    )
