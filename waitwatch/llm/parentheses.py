"""Ordered forests encoded as balanced parentheses, navigated with a range min-max tree (Navarro and Sadakane, 2014).

A depth-first traversal writes a 1 on entering a node and a 0 on leaving it. The *excess* at a position is the number of
nodes that are open there. All operations are vectorized over arrays of positions.
"""

from __future__ import annotations

import numpy as np

from waitwatch.llm.arrays import lengths_to_offsets

BLOCK_BITS = 64

# Per-byte lookup tables: the excess after each bit, and the first bit where it has dropped by 0 to 9 (8 if none).
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_PREFIX_EXCESS = np.cumsum(2 * _BYTE_BITS.astype(np.int64) - 1, axis=1)
_FORWARD_SEARCH_TABLE = (
    np.minimum.accumulate(_PREFIX_EXCESS, axis=1)[:, :, None] > -np.arange(10)
).sum(axis=1)


class BitVector:
    """A bit vector stored in blocks, with a precomputed rank for each block. The last block is padded with ones."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.ones(BLOCK_BITS - len(bits) % BLOCK_BITS, bool))
        self.blocks = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self.blocks).astype(np.int64)
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        block, offset = np.divmod(positions, BLOCK_BITS)
        return self._ones_before[block] + np.bitwise_count(
            self.blocks[block] & ((1 << offset.astype(np.uint64)) - 1)
        )


class BalancedParentheses:
    """A succinct forest. ``opens.rank`` numbers the nodes in preorder, and ``leaves.rank`` counts the ``()`` pairs."""

    def __init__(self, bits: np.ndarray):
        self.opens = BitVector(bits)
        self.leaves = BitVector(bits & ~np.append(bits[1:], True))
        byte_values = self.opens.blocks.view(np.uint8)
        excess = (
            self.excess(8 * np.arange(len(byte_values)))[:, None]
            + _PREFIX_EXCESS[byte_values]
        )
        min_excess, max_excess = (
            reducer(excess.reshape(-1, BLOCK_BITS), axis=1)
            for reducer in (np.min, np.max)
        )
        self._levels = []
        while len(min_excess) > 1:
            min_excess, max_excess = (
                np.pad(values, (0, len(values) % 2), "edge")
                for values in (min_excess, max_excess)
            )
            self._levels.append((min_excess, max_excess))
            min_excess, max_excess = min_excess.reshape(-1, 2).min(
                axis=1
            ), max_excess.reshape(-1, 2).max(axis=1)

    def excess(self, positions: np.ndarray) -> np.ndarray:
        """Return the excess just before each position."""
        return 2 * self.opens.rank(positions) - positions

    def find_close(self, open_positions: np.ndarray) -> np.ndarray:
        """Return the position of the matching closing parenthesis for each opening parenthesis."""
        return self.enclosing_close(open_positions + 1)

    def enclosing_close(self, positions: np.ndarray) -> np.ndarray:
        """Return the closing position of the innermost node open just before each position. That node must exist."""
        targets = self.excess(positions) - 1
        matches = self._search_block(positions, targets)
        unresolved = np.flatnonzero(matches < 0)
        blocks = self._next_block(
            positions[unresolved] // BLOCK_BITS, targets[unresolved]
        )
        matches[unresolved] = self._search_block(
            blocks * BLOCK_BITS, targets[unresolved]
        )
        return matches

    def _search_block(self, starts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the first position from each start to its block's end where the excess drops to the target, or -1."""
        block, offset = np.divmod(starts, BLOCK_BITS)
        remaining_bits = ~(~self.opens.blocks[block] >> offset.astype(np.uint64))
        excess_gaps = self.excess(starts) - targets
        matches = np.full(len(starts), -1)
        unresolved = np.arange(len(starts))
        for shift in range(0, BLOCK_BITS, 8):
            byte_values = (remaining_bits[unresolved] >> shift).astype(np.uint8)
            bit = _FORWARD_SEARCH_TABLE[
                byte_values, np.minimum(excess_gaps[unresolved], 9)
            ]
            matches[unresolved] = np.where(
                bit < 8, starts[unresolved] + shift + bit, -1
            )
            excess_gaps[unresolved] += _PREFIX_EXCESS[byte_values, -1]
            unresolved = unresolved[bit == 8]
        return matches

    def _next_block(
        self, blocks: np.ndarray, targets: np.ndarray, level: int = 0
    ) -> np.ndarray:
        """Return the next block at this tree ``level`` whose excess range contains each target."""
        if not len(blocks):
            return blocks
        min_excess, max_excess = self._levels[level]

        def in_range(indices: np.ndarray, target_excess: np.ndarray) -> np.ndarray:
            return (min_excess[indices] <= target_excess) & (
                target_excess <= max_excess[indices]
            )

        matches = blocks | 1
        unresolved = np.flatnonzero((matches == blocks) | ~in_range(matches, targets))
        left_child = 2 * self._next_block(
            blocks[unresolved] // 2, targets[unresolved], level + 1
        )
        matches[unresolved] = np.where(
            in_range(left_child, targets[unresolved]), left_child, left_child + 1
        )
        return matches
