"""Bounded subset-sum solver: choose how many items of each length to select so that they add up to a budget.

Uses the balanced dynamic program from Pisinger, "Linear time algorithms for knapsack problems with bounded
weights" (1999). From any selection near the budget, the optimum can be reached by adding an item whenever the sum is
too small and removing one whenever it is too large. No intermediate sum differs from the budget by more than the
maximum length, so the table size depends only on that length, and the result is still globally optimal.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np

from waitwatch.llm.arrays import (
    lengths_to_offsets,
    slices_by_weight,
    concat_ranges,
    run_start_mask,
)

_UNREACHABLE = np.iinfo(np.int64).max
_TRANSITIONS_PER_BATCH = 1 << 18


class _BalancedSubsetSumTable:
    """DP table of the sums reachable from the initial selection ``selected``, with the budget in the middle cell.

    The selected items form a queue and can only be removed in queue order, so none is removed twice. Each cell stores
    the smallest queue position over all paths that reach it, and the last transition of that path.
    """

    def __init__(self, lengths: np.ndarray, selected: np.ndarray, budget: int):
        self._lengths = lengths
        self._queue = lengths_to_offsets(selected)
        self.middle = int(lengths.max())
        self._givable = np.flatnonzero(selected)
        self._passed, self._last_move = np.full(
            2 * self.middle + 1, _UNREACHABLE
        ), np.full(2 * self.middle + 1, -1)
        self._passed[self.middle + lengths @ selected - budget] = 0
        self._moves: list[tuple[np.ndarray, np.ndarray, int]] = []
        self._move_offsets = [0]

    @property
    def is_met(self) -> bool:
        return self._passed[self.middle] < _UNREACHABLE

    def reached(self) -> np.ndarray:
        return np.flatnonzero(self._passed < _UNREACHABLE)

    def offer(self, item_type: int, max_items: int) -> None:
        """Add up to ``max_items`` items of one length, one at a time, until no cell improves."""
        frontier = self.reached()
        for _ in range(max_items):
            frontier = frontier[frontier < self.middle]
            if self.is_met or not len(frontier):
                return
            improved = [
                self._move(
                    frontier,
                    np.full(len(frontier), item_type),
                    1,
                    self._passed[frontier],
                )
            ]
            while (
                len(over_budget := improved[-1][improved[-1] > self.middle])
                and not self.is_met
            ):
                improved.append(self._give_back(over_budget))
            frontier = np.unique(np.concatenate(improved))

    def changes(self, cell: int) -> np.ndarray:
        """Backtrack from ``cell`` and return the net change in item count for each length."""
        deltas = np.zeros_like(self._lengths)
        move = self._last_move[cell]
        while move >= 0:
            batch = bisect_right(self._move_offsets, move) - 1
            (previous_moves, item_types, sign), index = (
                self._moves[batch],
                move - self._move_offsets[batch],
            )
            deltas[item_types[index]] += sign
            move = previous_moves[index]
        return deltas

    def _give_back(self, over_budget: np.ndarray) -> np.ndarray:
        """From each over-budget cell, remove the next queued item of each length. Return the cells that improve."""
        starts = np.searchsorted(
            self._queue[self._givable + 1], self._passed[over_budget], "right"
        )
        counts, improved = len(self._givable) - starts, []
        for batch in slices_by_weight(counts, _TRANSITIONS_PER_BATCH):
            cells = np.repeat(over_budget[batch], counts[batch])
            item_types = self._givable[concat_ranges(starts[batch], counts[batch])]
            improved.append(
                self._move(
                    cells,
                    item_types,
                    -1,
                    np.maximum(self._passed[cells], self._queue[item_types]) + 1,
                )
            )
            if self.is_met:
                break
        return np.unique(np.concatenate(improved))

    def _move(
        self,
        cells: np.ndarray,
        item_types: np.ndarray,
        sign: int,
        queue_positions: np.ndarray,
    ) -> np.ndarray:
        targets = cells + sign * self._lengths[item_types]
        improving = np.flatnonzero(queue_positions < self._passed[targets])
        improving = improving[
            np.lexsort([queue_positions[improving], targets[improving]])
        ]
        improving = improving[run_start_mask(targets[improving])]
        self._moves.append(
            (self._last_move[cells[improving]], item_types[improving], sign)
        )
        self._passed[targets[improving]] = queue_positions[improving]
        self._last_move[targets[improving]] = self._move_offsets[-1] + np.arange(
            len(improving)
        )
        self._move_offsets.append(self._move_offsets[-1] + len(improving))
        return targets[improving]


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select the same fraction of every length, rounded so that the shortfall is less than the maximum length."""
    total = int(lengths @ counts)
    selected, remainders = np.array(
        [divmod(count * budget, total) for count in counts.tolist()]
    ).T
    remaining_budget = budget - lengths @ selected
    # Round up at random, favouring larger remainders, so that rare lengths are represented too.
    fractional = np.flatnonzero(remainders)
    for item_type in fractional[
        np.argsort(rng.random(len(fractional)) / remainders[fractional])
    ]:
        if lengths[item_type] <= remaining_budget:
            selected[item_type] += 1
            remaining_budget -= lengths[item_type]
    return selected


def solve_bounded_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many items of each positive length to select, at most ``counts``, for the sum closest to ``budget``.

    Ties go to the smaller sum. The budget must not exceed the sum of all items. The search starts from a proportional
    allocation and stops once the budget is met, so the length distribution is largely preserved.
    """
    rng = np.random.default_rng(seed)
    gcd = int(np.gcd.reduce(lengths))
    order = rng.permutation(len(lengths))
    lengths = lengths[order] // gcd
    counts = counts[order]
    scaled_budget = (budget + (gcd - 1) // 2) // gcd
    selected = _allocate_proportionally(lengths, counts, scaled_budget, rng)
    table = _BalancedSubsetSumTable(lengths, selected, scaled_budget)
    for item_type in np.flatnonzero(selected < counts):
        if not table.is_met:
            table.offer(item_type, counts[item_type] - selected[item_type])
    cells = table.reached()
    best_cell = cells[
        np.argmin(np.abs((cells - table.middle + scaled_budget) * gcd - budget))
    ]
    return (selected + table.changes(best_cell))[np.argsort(order)]
