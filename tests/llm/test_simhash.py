"""Test SimHash fingerprints and their connected components against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.corpus import corpus, document, edge_case_documents, generate_text
from waitwatch.llm.anchors import CoveringCode, link_fingerprints, syndromes
from waitwatch.llm.simhash import find_near_duplicate_groups


def test_probes_cover_home_anchors_of_all_values_within_hamming_threshold():
    covering_code = CoveringCode(half=0, threshold=2)
    flip_masks = np.array(
        [
            sum(1 << bit for bit in bits)
            for n in range(3)
            for bits in combinations(range(32), n)
        ],
        "u8",
    )
    for value in np.random.default_rng(0).integers(
        1 << 32, size=(200, 1), dtype=np.uint64
    ):
        probed_anchors = covering_code.replicate(value, at_home=False)["anchor"]
        assert not syndromes(probed_anchors).any()
        assert np.isin(
            covering_code.replicate(value ^ flip_masks, at_home=True)["anchor"],
            probed_anchors,
        ).all()


def test_bucket_splitting_preserves_components_without_quadratic_edge_count(spark):
    rng, values = random.Random(0), set()

    def flip_random_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            values.add(value := flip_random_bits(value, rng.randint(3, 5)))
    values = sorted(values | {flip_random_bits(value, 2) for _ in range(300)})
    signed_values = np.array(values, np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": signed_values}))
    edges = (
        link_fingerprints(fingerprints_df, 4, bucket_replicas=2000, bucket_homes=64)
        .distinct()
        .collect()
    )

    components = {value: {index} for index, value in enumerate(signed_values.tolist())}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update({signed_values[index].item(): merged for index in merged})
    assert [
        min(component) for component in components.values()
    ] == brute.connected_components(values, 4)
    assert len(edges) < 10 * len(values)


def test_fingerprints_and_components_match_brute_force(spark):
    near_duplicates = [
        generate_text(seed, 600) + f" extra{i}" * i
        for seed in range(4)
        for i in range(8)
    ]
    texts = [
        *near_duplicates,
        generate_text(0, 600).upper(),
        "one",
        "ONE\ttwo three",
        "one two  three",
        "a b c d",
        "a b c d e",
    ]
    rows = [
        *(document(100 - i, text) for i, text in enumerate(texts)),
        *edge_case_documents(),
    ]
    rows.sort(key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0))
    fingerprints = [brute.simhash(row["text"]) for row in rows]
    roots = brute.connected_components(fingerprints, 4)
    assert len(set(roots)) < len(set(fingerprints))
    expected = [
        (row["doc_id"], fingerprint, rows[root]["doc_id"], row == rows[root])
        for row, fingerprint, root in zip(rows, fingerprints, roots)
    ]
    actual = find_near_duplicate_groups(corpus(spark, rows)).collect()
    assert_same_rows(
        [
            (row.doc_id, row.fingerprint % 2**64, row.component_id, row.leads)
            for row in actual
        ],
        expected,
    )
