"""Test substring deduplication against a brute-force index of all windows, and its query against the reference SQL."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.corpus import (
    corpus,
    document,
    collect_in_input_order,
    edge_case_documents,
    generate_text,
    force_hash_collisions,
)
from waitwatch.llm.queries import DEDUPLICATED_SUBSTRINGS_SQL, deduplicated_substrings
from waitwatch.llm.substring_dedup import dedup_substrings
from waitwatch.llm.suffix_trees import SUFFIXES_PER_GROUP


def overlapping_documents(window: int) -> list[dict]:
    """Build documents with roughly window-sized slices of one text, a passage most of them share, and repetitive word runs."""
    rng = random.Random(0)
    shared_words = generate_text(1, 400).split()
    rows = []
    for doc_id in rng.sample(range(1000), 80):
        start = rng.randrange(300)
        length = window + rng.choice([-1, 0, 1, 3 * window])
        parts = [
            generate_text(doc_id + 2, 30),
            "\t".join(shared_words[start : start + length]),
            generate_text(doc_id + 2000, 9),
        ]
        parts += [generate_text(0, window + 2)] * (doc_id % 4 > 0) + [
            " ".join(rng.choices("ab", [30, 1], k=doc_id % 90))
        ]
        rows.append(document(doc_id, "\n".join(rng.sample(parts, len(parts)))))
    return [
        *rows,
        document(2000, f"{generate_text(5000, window)} {generate_text(5000, window)}"),
    ]


@pytest.mark.parametrize(
    ("window", "group_suffixes"), [(50, SUFFIXES_PER_GROUP), (7, 120)]
)
def test_removes_only_words_in_windows_seen_in_earlier_documents(
    spark, window, group_suffixes
):
    whitespace_doc = document(
        3000, f" Before\n\n{generate_text(0, window + 2)}  after\tit "
    )
    rows = [whitespace_doc, *overlapping_documents(window), *edge_case_documents()]
    expected = brute.remove_duplicate_spans(
        [(row["doc_id"], row["text"]) for row in rows], window
    )
    actual = collect_in_input_order(
        dedup_substrings(corpus(spark, rows), window, group_suffixes)
    )
    assert [brute.words(row["text"]) for row in actual] == expected
    assert actual[0]["text"] == " Before\n\nafter\tit "
    assert actual[0]["removed_spans"] == [{"start": 1, "end": window + 3}]
    for before, after, remaining_words in zip(rows, actual, expected):
        assert (
            after["n_words"]
            == len(brute.words(before["text"]))
            == len(remaining_words) + after["n_removed"]
        )
        assert after["n_removed"] or after["text"] == before["text"]


def test_removes_only_true_duplicates_when_hashes_collide(spark, monkeypatch):
    force_hash_collisions(monkeypatch)
    texts = [
        f"{generate_text(0, 49)} {word}"
        for word in ("aswaaafuhmejaxje", "uaayyhaatvevicpz", "uaayyhaatvevicpz")
    ]
    actual = collect_in_input_order(
        dedup_substrings(
            corpus(spark, [document(*id_and_text) for id_and_text in enumerate(texts)])
        )
    )
    assert [row["n_removed"] for row in actual] == [0, 0, 50]


def test_empty_table_returns_no_rows(spark):
    assert not dedup_substrings(corpus(spark, [])).collect()


def test_query_matches_reference_sql(spark, small_dir, tmp_path):
    base_table = pq.read_table(
        f"{small_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    documents = pa.Table.from_pylist(
        [*base_table.to_pylist(), *overlapping_documents(50), *edge_case_documents()],
        base_table.schema,
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    expected = (
        duckdb.connect()
        .register("documents", documents)
        .sql(DEDUPLICATED_SUBSTRINGS_SQL)
        .to_arrow_table()
    )
    actual = deduplicated_substrings(spark, str(tmp_path)).toArrow()
    assert actual.schema.types == expected.schema.types and any(
        actual["n_removed"].to_pylist()
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
