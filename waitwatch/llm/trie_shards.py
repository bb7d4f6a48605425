"""Balanced-parentheses encoding of the partial prefix trie covered by one shard of sorted conversations.

Each row of a shard is a *piece*, a contiguous segment of a conversation. Its ``path`` consists of a *stem*, the key
of the node the piece attaches to, followed by the digests of its turns. Pieces are sorted by path in descending
order, so a path that is a prefix of another comes after it, and comparing a path with the previous one is enough to
find its longest prefix seen so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

from waitwatch.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    to_binary,
    to_list_array,
)
from waitwatch.llm.corpus import DIGEST_BYTES
from waitwatch.llm.exchange import Batches
from waitwatch.llm.parentheses import BalancedParentheses
from waitwatch.llm.words import split_batches_by_size

ROOT_PREFIX_DIGEST = bytes(DIGEST_BYTES)
# One row per (node, shard). For nodes with a ``spine`` key, the counts are partial aggregates for this shard only.
PARTIAL_NODE_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, turn_digest binary, tokens long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends array<long>, is_stem boolean, spine binary, parent_spine binary"
)


def node_key(stem: bytes, turns_sha256: bytes) -> bytes:
    """Return the key of the node reached from ``stem`` via the given turns. Continuation pieces use it as their stem."""
    return hashlib.sha256(stem + turns_sha256).digest()[:DIGEST_BYTES]


def _common_prefix_lengths(paths: pa.Array) -> np.ndarray:
    """Return each path's longest common prefix (LCP) length with the previous path, in symbols; 0 for the first."""
    path_bytes, byte_lengths = from_binary(paths)
    symbols = path_bytes.view(f"V{DIGEST_BYTES}")
    lengths = byte_lengths // DIGEST_BYTES
    starts = lengths_to_offsets(lengths)[:-1]
    lcp = np.minimum(lengths, np.append(0, lengths[:-1]))
    path_idx = segment_ids(lcp)
    level = concat_ranges(0, lcp)
    is_mismatch = (
        symbols[starts[path_idx] + level] != symbols[starts[path_idx - 1] + level]
    )
    np.minimum.at(lcp, path_idx[is_mismatch], level[is_mismatch])
    return lcp


def _range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each half-open range."""
    prefix_sums = lengths_to_offsets(values)
    return prefix_sums[ends] - prefix_sums[starts]


class _Shard:
    """The partial trie of one shard, with nodes numbered in preorder.

    The pieces passing through a node form a contiguous range, as do the nodes of its subtree. The first ``inherited``
    nodes are the boundary path (spine) shared with the previous shard, which has already included them in its child,
    leaf and token counts.
    """

    def __init__(self, pieces: pa.RecordBatch, inherited: int):
        path_bytes, byte_lengths = from_binary(pieces["path"])
        lengths = byte_lengths // DIGEST_BYTES
        lcp = _common_prefix_lengths(pieces["path"])
        open_counts = lengths - lcp
        close_counts = lengths - np.append(lcp[1:], 0)
        run_lengths = np.column_stack([open_counts, close_counts]).ravel()
        bits = np.repeat(np.tile([True, False], len(pieces)), run_lengths)
        path_ends = lengths_to_offsets(run_lengths)[1::2]

        self._pieces = pieces
        self._opened = open_counts
        self._tree = BalancedParentheses(bits)
        self._opens = np.flatnonzero(bits)
        self._closes = self._tree.find_close(self._opens)
        self._level = self._tree.excess(self._opens)
        self._first, self._end = (
            np.searchsorted(path_ends, bound, "right")
            for bound in (self._opens, self._closes)
        )
        self._symbols, self._symbol = (
            path_bytes.reshape(-1, DIGEST_BYTES),
            lengths_to_offsets(lengths)[self._first] + self._level,
        )
        self._is_inherited = np.arange(len(self._opens)) < inherited
        self._goes_on = pieces["goes_on"].to_numpy(zero_copy_only=False)

        node_by_close = np.zeros(len(bits), np.int64)
        node_by_close[self._closes] = np.arange(len(self._opens))
        self._last_node = node_by_close[self._tree.enclosing_close(path_ends)]
        self._parent, has_parent = np.full(len(self._opens), -1), self._level > 0
        self._parent[has_parent] = node_by_close[
            self._tree.enclosing_close(self._opens[has_parent])
        ]

    def shares(self) -> pa.RecordBatch:
        """Return this shard's per-node partial aggregates as ``PARTIAL_NODE_SCHEMA`` rows."""
        conv_ids = self._pieces["conv_id"].to_numpy()
        is_stem = self._level == 0
        num_nodes = len(self._level)
        min_conv_ids = np.minimum.reduceat(
            np.append(conv_ids, 0), np.column_stack([self._first, self._end]).ravel()
        )[::2]
        tokens = self._pieces["tokens"].flatten().to_numpy()[self._symbol]
        digests = to_binary(
            self._symbols[self._symbol].ravel(), np.full(num_nodes, DIGEST_BYTES)
        )
        terminal_nodes = self._last_node[~self._goes_on]
        parents = pa.array(self._parent, mask=is_stem)
        spine_keys = self._spines()
        return pa.record_batch(
            {
                "conv_id": min_conv_ids,
                "depth": self._pieces["depth"].to_numpy()[self._first] + self._level,
                "parent_conv_id": pa.array(min_conv_ids).take(parents),
                "turn_digest": digests.take(
                    pa.array(np.arange(num_nodes), mask=is_stem)
                ),
                "tokens": tokens,
                "n_convs": self._end - self._first,
                "n_children": np.bincount(
                    self._parent[~is_stem & ~self._is_inherited], minlength=num_nodes
                ),
                "n_leaves": self._leaves(),
                "saved_tokens": self._savings(tokens),
                "ends": to_list_array(
                    pa.array(
                        conv_ids[~self._goes_on][
                            np.argsort(terminal_nodes, stable=True)
                        ]
                    ),
                    np.bincount(terminal_nodes, minlength=num_nodes),
                ),
                "is_stem": is_stem,
                "spine": spine_keys,
                "parent_spine": spine_keys.take(parents),
            }
        )

    def _leaves(self) -> np.ndarray:
        """Count leaves per subtree, excluding ``()`` pairs that have a continuation or belong to the previous shard."""
        pair_counts = self._tree.leaves.rank(self._closes) - self._tree.leaves.rank(
            self._opens
        )
        is_false_leaf = (self._opened > 0) & (
            self._goes_on | self._is_inherited[self._last_node]
        )
        return pair_counts + _range_sums(
            self._pieces["leaves_below"].to_numpy() - is_false_leaf,
            self._first,
            self._end,
        )

    def _savings(self, tokens: np.ndarray) -> np.ndarray:
        node_savings = tokens * (self._end - self._first - ~self._is_inherited)
        subtree_savings = _range_sums(
            node_savings,
            self._tree.opens.rank(self._opens),
            self._tree.opens.rank(self._closes),
        )
        return subtree_savings + _range_sums(
            self._pieces["saved_below"].to_numpy(), self._first, self._end
        )

    def _spines(self) -> pa.Array:
        """Return keys for nodes that may also occur in other shards: on the boundary paths and where pieces connect."""
        on_spine = (
            self._is_inherited | (self._end == len(self._pieces)) | (self._level == 0)
        )
        on_spine[self._last_node[self._goes_on]] = True
        keys = np.full(len(on_spine), None)
        for node in np.flatnonzero(on_spine):
            path = self._symbols[
                self._symbol[node] - self._level[node] : self._symbol[node] + 1
            ]
            stem = path[0].tobytes()
            turns = path[1:].tobytes()
            keys[node] = (
                node_key(stem, hashlib.sha256(turns).digest()) if turns else stem
            )
        return pa.array(keys, pa.binary())


def encode_shards(
    batches: Batches, inherited: Mapping[int, int], shard_turns: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``PARTIAL_NODE_SCHEMA`` batches for one sorted ``slice`` of pieces.

    ``inherited[slice]`` is the number of nodes shared with the previous slice.
    """
    last_path = None
    for pieces in split_batches_by_size(batches, "path", shard_turns * DIGEST_BYTES):
        if last_path is None:
            num_inherited = inherited[pieces["slice"][0].as_py()]
        else:
            num_inherited = _common_prefix_lengths(
                pa.concat_arrays([last_path, pieces["path"][:1]])
            )[1]
        yield _Shard(pieces, num_inherited).shares()
        last_path = pieces["path"][-1:]
