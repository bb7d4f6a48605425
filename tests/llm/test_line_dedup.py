"""Test line deduplication against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import pytest

from tests.llm import brute
from tests.llm.corpus import (
    corpus,
    document,
    collect_in_input_order,
    edge_case_documents,
    force_hash_collisions,
)
from waitwatch.llm.line_dedup import dedup_lines
from waitwatch.llm.set_join import SetJoinConfig


def borderline_documents() -> list[dict]:
    """Generate similar lines around the threshold and size-class boundaries, plus many from a tiny vocabulary."""
    rng, lines = random.Random(0), ["a b c d", "a b c d e", "d c  b\ta a"]
    for size in (1, 2, 5, 9, 20, 85, 180, 1500):
        words = [
            f"w{word_id}" for word_id in rng.sample(range(3000), size + size // 3 + 1)
        ]
        for _ in range(25):
            base_words = [word for word in words[:size] if rng.random() > 0.05]
            lines.append(
                " ".join(
                    base_words + rng.sample(words[size:], rng.randint(0, size // 5 + 1))
                )
            )
    lines += (
        " ".join(rng.sample("klmnopqrstuvwx", rng.randint(3, 9))) for _ in range(500)
    )
    rng.shuffle(lines)
    return [
        document(i, "\n".join([*lines[i : i + 7], "", "Read more"]))
        for i in range(0, len(lines), 7)
    ]


@pytest.mark.parametrize(
    ("percent", "layout"),
    [
        (80, SetJoinConfig()),
        (70, SetJoinConfig(count_bits=12, bucket_postings=4000, list_postings=60)),
    ],
)
def test_removes_only_near_duplicates_of_earlier_lines(spark, percent, layout):
    rows = [*borderline_documents(), *edge_case_documents()]
    rows.sort(key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0))
    unique_docs = list(
        dict.fromkeys(
            (row["doc_id"], row["text"]) for row in rows if row["doc_id"] is not None
        )
    )
    expected = dict(
        zip(
            unique_docs,
            brute.remove_near_duplicate_lines(
                [text for _, text in unique_docs], percent
            ),
        )
    )
    actual = collect_in_input_order(
        dedup_lines(corpus(spark, rows), percent / 100, layout)
    )
    assert [row["text"] for row in actual] == [
        expected.get((row["doc_id"], row["text"]), row["text"]) for row in rows
    ]
    for before, after in zip(rows, actual):
        assert after["n_lines"] == (
            0 if before["text"] is None else before["text"].count("\n") + 1
        )
        assert (
            not after["text"]
            or after["n_lines"] - after["n_removed_lines"]
            == after["text"].count("\n") + 1
        )


def test_keeps_only_first_occurrence_when_posting_lists_are_split(spark):
    rows = [
        document(i, f"own{i}\nall rights reserved\nreserved rights all all")
        for i in range(300)
    ]
    long_doc = document(300, "\n".join(f"entry{i % 20_000}" for i in range(40_000)))
    docs = corpus(spark, [long_doc, *rows[::-1], *[rows[0]] * 50])
    actual = collect_in_input_order(
        dedup_lines(
            docs,
            layout=SetJoinConfig(count_bits=18, bucket_postings=9000, list_postings=50),
        )
    )
    assert actual[0]["text"] == "\n".join(f"entry{i}" for i in range(20_000))
    assert [row["text"] for row in actual[1:300]] == [
        f"own{i}" for i in range(299, 0, -1)
    ]
    assert [row["text"] for row in actual[300:]] == ["own0\nall rights reserved"] * 51


def test_null_and_blank_texts_are_unchanged(spark):
    texts = [None, "", "\n \n \n"]
    actual = collect_in_input_order(
        dedup_lines(corpus(spark, [document(*pair) for pair in enumerate(texts)]))
    )
    assert [
        (row["text"], row["n_lines"], row["n_removed_lines"]) for row in actual
    ] == [*zip(texts, (0, 1, 4), [0] * 3)]


def test_keeps_distinct_lines_and_removes_duplicates_despite_hash_collisions(
    spark, monkeypatch
):
    force_hash_collisions(monkeypatch)
    texts = ["aswaaafuhmejaxje", "uaayyhaatvevicpz", "uaayyhaatvevicpz"]
    actual = collect_in_input_order(
        dedup_lines(corpus(spark, [document(*pair) for pair in enumerate(texts)]))
    )
    assert [row["text"] for row in actual] == [*texts[:2], ""]
