"""Test token counting and sequence packing against the tokenizers library."""

from __future__ import annotations

import random
import string
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    corpus,
    document,
    collect_in_input_order,
    edge_case_documents,
    generate_text,
)
from waitwatch.llm import bpe
from waitwatch.llm.bpe import Encoder, tokenizer_path
from waitwatch.llm.packing import (
    PackingConfig,
    balance_steps,
    fill_windows,
    pack_documents,
    explode_chunks,
)
from waitwatch.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from waitwatch.llm.token_counts import count_tokens

FRAGMENTS = [
    *" \n\t\r'.,<|1aAzéÉßΣİ語😀\u0301\u00a0\u0085\u2003\u3000\x1c",
    "  ",
    "'s",
    "aaa",
    "the",
    "<|endoftext|>",
]
TEXTS = (
    st.none()
    | st.text(max_size=30)
    | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


@cache
def both(name: str) -> tuple[Encoder, Tokenizer]:
    return Encoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return both(name)[1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@given(texts=st.lists(TEXTS, min_size=1, max_size=8))
@settings(deadline=None, derandomize=True, max_examples=200)
def test_bpe_encoder_matches_reference_tokenizer(name, texts):
    token_ids, counts = both(name)[0].encode(pa.array(texts, pa.string()))
    actual = [
        text_ids.tolist() for text_ids in np.split(token_ids, np.cumsum(counts)[:-1])
    ]
    assert actual == [reference_token_ids(name, text) for text in texts]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@pytest.mark.parametrize(
    "letters",
    [string.ascii_lowercase, string.ascii_letters + "éß", "語言文字的一是不了人"],
)
def test_long_word_is_merged_in_short_segments_and_matches_reference(
    name, letters, monkeypatch
):
    word = "".join(random.Random(0).choices(letters, k=100_000))
    max_lengths = []
    original_merge = bpe.merge_by_rank

    def merge_spy(symbols, lengths, *merge_table):
        max_lengths.append(lengths.max())
        return original_merge(symbols, lengths, *merge_table)

    monkeypatch.setattr(bpe, "merge_by_rank", merge_spy)
    assert both(name)[0].encode(pa.array([word]))[0].tolist() == reference_token_ids(
        name, word
    )
    assert max(max_lengths) < len(word) / 20


def test_counts_tokens_in_edge_case_documents(spark):
    rows = edge_case_documents()
    actual = collect_in_input_order(
        count_tokens(corpus(spark, rows), tokenizer_path(COUNTING_TOKENIZER))
    )
    assert [row["n_tokens"] for row in actual] == [
        len(reference_token_ids(COUNTING_TOKENIZER, row["text"])) for row in rows
    ]


def test_empty_table_returns_no_counts(spark):
    assert not count_tokens(
        corpus(spark, []), tokenizer_path(COUNTING_TOKENIZER)
    ).collect()


@given(st.lists(st.integers(1, 70), max_size=60))
@settings(deadline=None, derandomize=True)
def test_packs_each_token_once_with_at_most_one_underfilled_window(lengths):
    windows = fill_windows(lengths, PackingConfig(tiers=(4, 8, 16), slack=1))
    tokens = [
        (chunk.document, chunk.start + n)
        for window in windows
        for chunk in window
        for n in range(chunk.length)
    ]
    assert sorted(tokens) == [
        (doc_index, position)
        for doc_index, length in enumerate(lengths)
        for position in range(length)
    ]
    window_sizes = [sum(chunk.length for chunk in window) for window in windows]
    assert max(window_sizes, default=0) <= 16
    assert sum(size not in (4, 8, 15, 16) for size in window_sizes) <= 1


def test_short_documents_fill_large_windows_before_small_ones():
    windows = fill_windows(
        [10, 6, 5, 3, 2, 2], PackingConfig(tiers=(4, 8, 16), slack=0)
    )
    assert [[chunk.length for chunk in window] for window in windows] == [
        [10, 6],
        [5, 3],
        [2, 2],
    ]


def test_each_step_has_one_context_size_and_equal_cost_per_rank():
    contexts = np.array([4] * 8 + [8] * 4)
    costs = np.array([*random.Random(0).sample(range(8), 8), 1, 9, 1, 9])
    steps, ranks = balance_steps(contexts, costs, PackingConfig(tiers=(4, 8), ranks=2))
    assert len(set(zip(steps, contexts))) == len(set(steps)) == 4
    for step in set(steps):
        assert (
            len({costs[(steps == step) & (ranks == rank)].sum() for rank in (0, 1)})
            == 1
        )


def test_packed_sequences_contain_exactly_the_input_tokens(spark):
    rows = [
        *(document(i, generate_text(i, 5 * i)) for i in range(90)),
        *edge_case_documents(),
    ]
    sequences_df = pack_documents(
        corpus(spark, rows).repartition(2, "row"), tokenizer_path(PACKING_TOKENIZER)
    )
    actual = Counter()
    sequence_lengths = Counter()
    context_sizes = {}
    for chunk in explode_chunks(sequences_df).collect():
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
        context_sizes[chunk.sequence_id] = chunk.context
        token_ids = np.frombuffer(chunk.ids, "<u4").tolist()
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *token)
            for token in enumerate(token_ids, chunk.start)
        )

    expected = Counter()
    for row in rows:
        token_ids = [*reference_token_ids(PACKING_TOKENIZER, row["text"]), 0]
        expected.update(
            (row["doc_id"], len(token_ids), *token) for token in enumerate(token_ids)
        )
    assert actual == expected
    assert all(
        sequence_lengths[sequence_id] <= context_size
        for sequence_id, context_size in context_sizes.items()
    )
    assert sequence_lengths.total() > 0.99 * sum(context_sizes.values())
