"""A generalized suffix tree over words, built as independent subtrees (Hunt et al., 2001; Mansour et al., 2011).

Each suffix is assigned to the subtree of its shortest prefix that is not hot, i.e. not shared by too many suffixes.
That is usually one word, or more after a common word such as "the". Subtrees are partitioned into groups that fit
in a task's memory, and each task builds its group independently.

The tree is only built to the depth of one window. Shuffling the words of every suffix would multiply the data size
by that depth, so a suffix is encoded as the fingerprints of its first 1, 4, 13, ... words. These label the edges, so
the tree branches at those depths. The deepest fingerprint has 64 bits, and each of the others adds 32.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from waitwatch.llm.arrays import (
    hash_combine,
    from_binary,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts_and_lengths,
)
from waitwatch.llm.exchange import Batches, PortableBroadcast, shuffle_records
from waitwatch.llm.words import split_batches_by_size

# A passage holds the 64-bit hashes of consecutive words in a document, beginning at word index ``start``.
PASSAGE_SCHEMA = "doc_id long, tag int, start long, words binary"
SUFFIXES_PER_GROUP = 400_000
# Maximum number of hot prefixes extended at each depth, which bounds the size of the broadcast table.
MAX_HOT_PREFIXES = 1 << 20

_CHUNK_BYTES = 2 << 20


def compute_span_fingerprints(
    word_hashes: np.ndarray, length: int
) -> dict[int, np.ndarray]:
    """Fingerprint the spans starting at each word, keyed by span length: ``length``, its half, and so on down to 1."""
    if length == 1:
        return {1: word_hashes}
    half = (length + 1) // 2
    fingerprints = compute_span_fingerprints(word_hashes, half)
    shift = length - half
    return fingerprints | {
        length: hash_combine(fingerprints[half][:-shift], fingerprints[half][shift:])
    }


def branching_depths(window: int) -> list[int]:
    """Return every other span length from ``compute_span_fingerprints``, in ascending order and ending at ``window``."""
    return [*(branching_depths((window + 3) // 4) if window > 1 else []), window]


def _leaf_dtype(window: int) -> np.dtype:
    path_fields = [
        ("upper", "<u4", (len(branching_depths(window)) - 1,)),
        ("deepest", "<u8"),
    ]
    return np.dtype(
        [
            *path_fields,
            ("before", "<u4"),
            ("after", "<u4"),
            ("doc_id", "<i8"),
            ("tag", "<i4"),
            ("start", "<i4"),
        ]
    )


@dataclass(frozen=True)
class _HotPrefixes:
    """The sorted prefixes of one length that are shared by too many suffixes, with the minimum document id of each."""

    prefixes: np.ndarray
    first_ids: np.ndarray

    def holds(self, prefixes: np.ndarray) -> np.ndarray:
        return (
            self.prefixes.take(np.searchsorted(self.prefixes, prefixes), mode="clip")
            == prefixes
        )


class _SuffixBatch:
    """All suffixes of at least ``window`` words in a batch of passages."""

    def __init__(self, passages: pa.RecordBatch, window: int):
        raw_bytes, byte_counts = from_binary(passages["words"])
        self._passages = passages
        self._window = window
        self._words = raw_bytes.view("<u8").copy()
        self._counts = byte_counts // 8 - window + 1
        self._positions = concat_ranges(
            lengths_to_offsets(byte_counts // 8)[:-1], self._counts
        )
        fingerprints = compute_span_fingerprints(self._words, window)
        self.paths = [
            fingerprints[depth][self._positions] for depth in branching_depths(window)
        ]
        self.doc_ids = np.repeat(passages["doc_id"].to_numpy(), self._counts)

    def descend(self, hot_levels: list[_HotPrefixes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest non-hot prefix, and the indices of suffixes that are hot at every given level."""
        prefixes = self.paths[0].copy()
        hot_idx = np.arange(len(self.doc_ids))
        for level, next_prefixes in zip(hot_levels, [*self.paths[1:], self.paths[-1]]):
            hot_idx = hot_idx[level.holds(prefixes[hot_idx])]
            prefixes[hot_idx] = next_prefixes[hot_idx]
        return prefixes, hot_idx

    def leaves(self) -> np.ndarray:
        """Return a leaf per suffix, with the word hashes before and after its first window (0 at a passage boundary)."""
        leaves = np.empty(len(self.doc_ids), _leaf_dtype(self._window))
        offsets = lengths_to_offsets(self._counts)
        for level, path in enumerate(self.paths[:-1]):
            leaves["upper"][:, level] = path
        leaves["deepest"], leaves["doc_id"] = self.paths[-1], self.doc_ids
        leaves["before"] = self._words[self._positions - 1]
        leaves["after"] = self._words.take(self._positions + self._window, mode="clip")
        leaves["before"][offsets[:-1]] = leaves["after"][offsets[1:] - 1] = 0
        leaves["tag"] = np.repeat(self._passages["tag"].to_numpy(), self._counts)
        leaves["start"] = concat_ranges(
            self._passages["start"].to_numpy(), self._counts
        )
        return leaves


def _find_hot_prefixes(
    passages_df: DataFrame, window: int, max_suffixes: int
) -> list[_HotPrefixes]:
    """Find the prefixes with over ``max_suffixes`` suffixes at each level. Only extensions of hot prefixes are counted."""
    hot_levels: list[_HotPrefixes] = []

    def count_prefixes(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "words", _CHUNK_BYTES):
            suffixes = _SuffixBatch(batch, window)
            prefixes, hot_idx = suffixes.descend(hot_levels)
            table = pa.table(
                {
                    "prefix": prefixes[hot_idx].view(np.int64),
                    "id": suffixes.doc_ids[hot_idx],
                }
            )
            by_prefix = table.group_by("prefix", use_threads=False)
            yield from by_prefix.aggregate(
                [("id", "count"), ("id", "min")]
            ).to_batches()

    for _ in branching_depths(window):
        partial_counts = passages_df.mapInArrow(
            count_prefixes, "prefix long, id_count long, id_min long"
        ).groupBy("prefix")
        totals_df = partial_counts.agg(
            F.min("id_min").alias("first_id"), F.sum("id_count").alias("suffixes")
        )
        hot_table = totals_df.filter(col("suffixes") > max_suffixes).toArrow()
        if not len(hot_table):
            break
        prefixes = hot_table["prefix"].to_numpy().view(np.uint64)
        hot_levels.append(
            _HotPrefixes(
                np.sort(prefixes),
                hot_table["first_id"].to_numpy()[np.argsort(prefixes)],
            )
        )
    return hot_levels


def build_subtrees(leaves: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaves in tree order, and the depth of each leaf's lowest common ancestor with the previous leaf.

    Together the two arrays encode the tree: a node at depth d is a run of leaves joined at depth d or more.
    """
    leaves = leaves.take(np.lexsort([leaves["deepest"], *leaves["upper"].T[::-1]]))
    depths = np.zeros(len(leaves), np.int32)
    shares_prefix = np.ones(len(leaves) - 1, bool)
    for depth, edges in zip(
        branching_depths(window), [*leaves["upper"].T, leaves["deepest"]]
    ):
        shares_prefix &= edges[1:] == edges[:-1]
        depths[1:][shares_prefix] = depth
    return leaves, depths


def _find_maximal_repeats(
    leaves: np.ndarray, window: int, split_nodes: _HotPrefixes | None
) -> pa.Table:
    """Return windows covering the maximal repeats under a group's full-depth nodes, except in their earliest document.

    A leaf with the same preceding and following words as its node's first leaf is interior to a longer repeat. The
    leaves at both ends of that repeat are reported, plus one interior leaf per window length, which is enough to
    cover it. The node's first leaf is also returned as their original, with ``is_repeat`` set to false.
    """
    leaves, depths = build_subtrees(leaves, window)
    node_starts, node_sizes = run_starts_and_lengths(depths < window)
    node_ids = segment_ids(node_sizes)
    doc_ids = leaves["doc_id"].copy()
    is_repeat = doc_ids > np.minimum.reduceat(doc_ids, node_starts)[node_ids]
    first_leaf_idx = np.minimum.reduceat(
        np.where(is_repeat, len(leaves), np.arange(len(leaves))), node_starts
    )[node_ids]
    is_redundant = is_repeat & (leaves["start"] % window > 0)
    for adjacent_words in (leaves["before"], leaves["after"]):
        is_redundant &= (adjacent_words == adjacent_words[first_leaf_idx]) & (
            adjacent_words != 0
        )

    split_idx = np.zeros(0, np.int64)
    if split_nodes is not None:
        split_idx = np.flatnonzero(split_nodes.holds(leaves["deepest"]))
        first_ids = split_nodes.first_ids[
            np.searchsorted(split_nodes.prefixes, leaves["deepest"][split_idx])
        ]
        is_repeat[split_idx] = doc_ids[split_idx] > first_ids
    repeat_idx = np.flatnonzero(is_repeat & ~is_redundant)
    original_idx = np.setdiff1d(
        first_leaf_idx[np.append(repeat_idx, split_idx)], repeat_idx
    )
    output_idx = np.append(repeat_idx, original_idx)
    return pa.table(
        {name: leaves[name][output_idx] for name in ("doc_id", "tag", "start")}
        | {"is_repeat": is_repeat[output_idx]}
    )


def find_repeated_windows(
    passages_df: DataFrame, window: int, group_suffixes: int = SUFFIXES_PER_GROUP
) -> DataFrame:
    """Return windows ``(doc_id, tag, start)`` that together cover every window also in a document with a smaller id.

    These rows have ``is_repeat`` set. The other rows are first occurrences, at least one for each repeat.

    A prefix that is still hot at full depth is itself a full-depth node. Its earliest document is already known
    from the prefix counts, so its leaves are spread across all groups to avoid skew.
    """
    num_suffixes = (
        passages_df.agg(F.sum(expr("octet_length(words) div 8") - window + 1)).first()[
            0
        ]
        or 0
    )
    num_groups = num_suffixes // group_suffixes + 1
    hot_levels = _find_hot_prefixes(
        passages_df, window, max(group_suffixes // 4, num_suffixes // MAX_HOT_PREFIXES)
    )
    has_hot_windows = len(hot_levels) == len(branching_depths(window))
    hot_broadcast = PortableBroadcast(passages_df.sparkSession, hot_levels)

    def partition_leaves(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in split_batches_by_size(batches, "words", _CHUNK_BYTES):
            suffixes = _SuffixBatch(batch, window)
            leaves, (prefixes, hot_idx) = suffixes.leaves(), suffixes.descend(
                hot_broadcast.value
            )
            if has_hot_windows:
                prefixes[hot_idx] = hash_combine(
                    leaves["doc_id"][hot_idx], leaves["start"][hot_idx]
                )
            yield leaves, prefixes % num_groups

    def find_group_repeats(_: int, raw_bytes: np.ndarray) -> pa.Table:
        return _find_maximal_repeats(
            raw_bytes.view(_leaf_dtype(window)),
            window,
            hot_broadcast.value[-1] if has_hot_windows else None,
        )

    return shuffle_records(
        passages_df,
        partition_leaves,
        find_group_repeats,
        "doc_id long, tag int, start int, is_repeat boolean",
        full_buckets=num_groups,
    )
