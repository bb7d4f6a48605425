"""Vectorized byte-pair encoding (BPE) of text batches, applying merges in rank order over ragged arrays."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from waitwatch.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    run_starts_and_lengths,
    segment_sums,
    to_binary,
)

# Larger batches have a higher share of duplicate words, and each distinct word is encoded only once.
BATCH_BYTES = 6 << 20

# Byte-level vocabularies map these bytes to themselves, and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_BYTE_TO_UNICODE = [
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
]

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_CUT_BEFORE, _CUT_BETWEEN = 1, 2
_SELF_TEST_TEXT = (
    "It's  Éa, ÿß naïveCamelCase.\nx1234 y!?\n\nZ\t we'll   ΟΔΟΣ 語 é _a-b\r\n aaaaa "
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def merge_by_rank(
    symbols: np.ndarray, lengths: np.ndarray, pairs: pd.Index, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges and return the resulting symbols and per-sequence counts. Sequences must be non-empty.

    ``pairs`` lists ``left << 32 | right`` in rank order, and ``products`` holds each pair's merged symbol. In each
    iteration, every sequence merges all occurrences of its lowest-ranked pair. Finished sequences leave the active set.
    """
    no_merge_rank = len(pairs)

    def lookup_ranks(positions: np.ndarray) -> np.ndarray:
        indices = pairs.get_indexer(
            symbols[positions].astype(np.int64) << 32
            | symbols.take(positions + 1, mode="clip")
        )
        return np.where(indices < 0, no_merge_rank, indices).astype(np.int32)

    output_starts = lengths_to_offsets(lengths)[:-1]
    result = np.empty_like(symbols)
    counts = lengths.copy()
    active_ids, symbols = np.arange(len(lengths)), symbols.copy()
    ranks = lookup_ranks(np.arange(len(symbols)))
    while len(active_ids):
        offsets = lengths_to_offsets(lengths)
        ranks[offsets[1:] - 1] = no_merge_rank
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])

        is_done = min_ranks == no_merge_rank
        target_ranks = np.repeat(min_ranks, lengths)
        keep_mask = target_ranks != no_merge_rank
        counts[active_ids[is_done]] = lengths[is_done]
        result[concat_ranges(output_starts[active_ids[is_done]], lengths[is_done])] = (
            symbols[~keep_mask]
        )

        left = np.flatnonzero((ranks == target_ranks) & keep_mask)
        # Pairs overlap in runs such as "aaaa", so merge every other occurrence, starting from the left.
        run_start = np.maximum.accumulate(
            np.where(np.diff(left, prepend=-2) > 1, left, 0)
        )
        left = left[(left - run_start) & 1 == 0]
        symbols[left], ranks[left], keep_mask[left + 1] = (
            products[ranks[left]],
            -1,
            False,
        )
        keep_indices = np.flatnonzero(keep_mask)
        active_ids = active_ids[~is_done]
        lengths = segment_sums(keep_mask, lengths)[~is_done]
        symbols, ranks = symbols[keep_indices], ranks[keep_indices]

        merged = np.flatnonzero(ranks < 0)
        ranks[merged], ranks[merged - 1] = lookup_ranks(merged), lookup_ranks(
            merged - 1
        )
    return result[concat_ranges(output_starts, counts)], counts


def mergeable_boundary_pairs(merges: np.ndarray) -> pd.Index:
    """Return the base symbol pairs (``left << 32 | right``) joined by any ``(left, right, merged)`` row of ``merges``."""
    first_symbol = {}
    last_symbol = {}
    boundary_pairs = set()
    for left, right, merged in merges.tolist():
        first_symbol[merged], last_symbol[merged] = first_symbol.get(
            left, left
        ), last_symbol.get(right, right)
        boundary_pairs.add(
            last_symbol.get(left, left) << 32 | first_symbol.get(right, right)
        )
    return pd.Index(sorted(boundary_pairs))


def split_at_unmergeable_boundaries(
    symbols: np.ndarray, lengths: np.ndarray, boundary_pairs: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Split sequences between symbols that no merge can join. Return segment lengths and segments per sequence.

    Splitting does not change the tokens, but lets the segments merge in parallel. A long unsplit word would otherwise
    need a pass over all its symbols for every merge rank that occurs in it.
    """
    is_segment_start = np.ones(len(symbols), bool)
    is_segment_start[1:] = (
        boundary_pairs.get_indexer(symbols[:-1].astype(np.int64) << 32 | symbols[1:])
        < 0
    )
    is_segment_start[lengths_to_offsets(lengths)[:-1]] = True
    return run_starts_and_lengths(is_segment_start)[1], segment_sums(
        is_segment_start, lengths
    )


class Encoder:
    """Byte-level BPE tokenizer that produces the same IDs as ``tokenizers`` with ``add_special_tokens=False``.

    Texts are split into chunks at boundaries that no pre-token spans, and each distinct chunk is encoded once. A
    plain Latin word is treated as a single pre-token; all other chunks go through the tokenizer's normalizer and
    pre-tokenizer. Special token strings that appear in the text are encoded as special tokens.
    """

    def __init__(self, path: str):
        """Load a ``tokenizer.json`` file. Raises ``ValueError`` if the tokenizer is not supported."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        model = json.loads(tokenizer.to_str())["model"]
        vocab = model.get("vocab")
        word_suffix = model.get("end_of_word_suffix") or ""
        if model["type"] != "BPE" or not all(
            char + word_suffix in vocab for char in _BYTE_TO_UNICODE
        ):
            raise ValueError(f"{path} is not a byte-level BPE tokenizer")

        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._specials = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._inner_ids = {char: vocab[char] for char in _BYTE_TO_UNICODE}
        self._final_ids = {char: vocab[char + word_suffix] for char in _BYTE_TO_UNICODE}
        merges = np.array(
            [[vocab[part] for part in (a, b, a + b)] for a, b in model["merges"]]
        )
        self._pairs = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        self._products = merges[:, 2].astype(np.int32)
        self._seams = mergeable_boundary_pairs(merges)
        self._folds_case = self._pre_tokens("A") == self._pre_tokens("a")
        self._drops_space = self._pre_tokens(" a") == self._pre_tokens("a")

        rank_by_token = np.full(tokenizer.get_vocab_size(), -1)
        rank_by_token[self._products] = np.arange(len(merges))
        if (rank_by_token[merges[:, :2]].max(axis=1) >= np.arange(len(merges))).any():
            raise ValueError(
                f"{path} uses a symbol in a merge that ranks before one that makes it"
            )
        sample = _SELF_TEST_TEXT + "a".join(self._specials)
        if (
            self.encode(pa.array([sample]))[0].tolist()
            != tokenizer.encode(sample, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"{path} splits text into pre-tokens in a way that is not supported"
            )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        chunks, chunks_per_text = self._chunks(texts)
        _, _, counts = self._encode_chunks(chunks.dictionary)
        return segment_sums(counts[chunks.indices.to_numpy()], chunks_per_text)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each."""
        chunks, chunks_per_text = self._chunks(texts)
        ids, starts, counts = self._encode_chunks(chunks.dictionary)
        raw_bytes, byte_lengths = from_binary(
            to_binary(ids[concat_ranges(starts, counts)], counts).take(chunks.indices)
        )
        return (
            raw_bytes.view(np.int32),
            segment_sums(byte_lengths, chunks_per_text) // ids.itemsize,
        )

    def _chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts before a word's leading space, after its last ASCII letter, and after an isolated newline."""
        data, lengths = from_binary(texts)
        byte = np.arange(256)
        is_non_space = ~np.isin(byte, _WHITESPACE_LEAD_BYTES)
        is_letter = ((byte | 0x20) >= ord("a")) & ((byte | 0x20) <= ord("z"))
        ends_word = (
            (byte < 0x80)
            & ~is_letter
            & ~np.isin(byte, list("".join(self._specials).encode()))
        )
        cut_table = _CUT_BEFORE * np.outer(
            byte == ord(" "), is_non_space
        ) + _CUT_BETWEEN * np.outer(is_letter, ends_word)

        is_boundary = np.zeros(len(data) + 1, bool)
        cut_types = cut_table.astype(np.uint8).ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[:-2] = cut_types == _CUT_BEFORE
        is_boundary[1:-1] |= cut_types == _CUT_BETWEEN
        newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
        is_boundary[
            newlines[
                is_non_space[data[newlines - 1]]
                & (data[newlines - 1] < 0x80)
                & is_non_space[data[newlines + 1]]
            ]
            + 1
        ] = True
        text_offsets = lengths_to_offsets(lengths)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return to_binary(data, np.diff(chunk_offsets)).dictionary_encode(), np.diff(
            np.searchsorted(chunk_offsets, text_offsets)
        )

    def _encode_chunks(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token IDs, plus each chunk's start offset and token count."""
        is_plain = pc.match_substring_regex(
            chunks.view(pa.string()), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        symbols, lengths = self._plain_words(chunks.filter(is_plain).view(pa.string()))
        fallback_chunks = [
            self._pre_tokens(chunk.decode(errors="replace"))
            for chunk in chunks.filter(~is_plain).to_pylist()
        ]
        pre_tokens = pa.array(
            [pre_token for chunk in fallback_chunks for pre_token in chunk],
            pa.list_(pa.int32()),
        )

        symbols = np.concatenate([symbols, pre_tokens.flatten().to_numpy()])
        pre_token_lengths = np.concatenate(
            [lengths, pre_tokens.value_lengths().to_numpy()]
        )
        segment_lengths, segments_per_pre_token = split_at_unmergeable_boundaries(
            symbols, pre_token_lengths, self._seams
        )
        ids, tokens_per_segment = merge_by_rank(
            symbols, segment_lengths, self._pairs, self._products
        )
        pre_tokens_per_chunk = np.concatenate(
            [np.ones_like(lengths), np.fromiter(map(len, fallback_chunks), np.int64)]
        )
        counts = segment_sums(
            tokens_per_segment,
            segment_sums(segments_per_pre_token, pre_tokens_per_chunk),
        )
        positions = (
            np.where(is_plain, np.cumsum(is_plain), len(lengths) + np.cumsum(~is_plain))
            - 1
        )
        return ids, lengths_to_offsets(counts)[positions], counts[positions]

    def _plain_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the base (unmerged) symbols of plain words and the symbol count of each word."""
        if self._folds_case:
            words = pc.utf8_lower(words)
        if self._drops_space:
            words = pc.ascii_ltrim(words, " ")
        data, lengths = from_binary(words)
        symbols = np.fromiter(self._inner_ids.values(), np.int32)[data]
        last_indices = lengths_to_offsets(lengths)[1:] - 1
        symbols[last_indices] = np.fromiter(self._final_ids.values(), np.int32)[
            data[last_indices]
        ]
        return symbols, lengths

    def _pre_tokens(self, chunk: str) -> list[list[int]]:
        """Pre-tokenize an arbitrary chunk and return the base (unmerged) symbols of each pre-token."""
        pre_tokens = []
        for part in filter(None, self._special_pattern.split(chunk)):
            if part in self._specials:
                pre_tokens.append([self._specials[part]])
                continue
            normalized = (
                part
                if self._normalizer is None
                else self._normalizer.normalize_str(part)
            )
            for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized):
                pre_tokens.append(
                    [*map(self._inner_ids.get, word[:-1]), self._final_ids[word[-1]]]
                )
        return pre_tokens
