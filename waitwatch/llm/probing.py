"""Multi-probe LSH with p-stable distributions: bucket keys for indexed vectors and probe sequences for queries.

Vectors are lifted onto a sphere, reducing maximum inner product to nearest neighbor search (Neyshabur and Srebro, 2015).
Each table hashes a vector by quantizing several Gaussian projections into slots (Datar et al., 2004). A query
probes its own bucket and those one slot away, in order of decreasing success probability (Lv et al., 2007).
"""

from __future__ import annotations

import heapq
import math

import numpy as np

_NORMAL_GRID = np.linspace(-8, 8, 801)
_NORMAL_CDF = np.array([math.erfc(-point / math.sqrt(2)) / 2 for point in _NORMAL_GRID])


def generate_perturbation_sets(n_projections: int, n_sets: int) -> np.ndarray:
    """Return the ``n_sets`` most likely sets of slot boundaries to cross, as 0/1 rows, starting with the empty set.

    Boundaries are indexed by their distance from the query, which makes the sets query-independent.
    Indices i and ``2 * n_projections - 1 - i`` are opposite boundaries of one slot and never appear in the same set.
    """
    n_boundaries = 2 * n_projections
    expected_scores = (np.arange(1, n_boundaries + 1) / (n_boundaries + 1)) ** 2
    selected = [()]
    heap = [(expected_scores[0], (0,))]
    while heap and len(selected) < n_sets:
        _, perturbation = heapq.heappop(heap)
        if not any(
            n_boundaries - 1 - boundary in perturbation for boundary in perturbation
        ):
            selected.append(perturbation)
        if (next_boundary := perturbation[-1] + 1) < n_boundaries:
            for successor in (
                (*perturbation[:-1], next_boundary),
                (*perturbation, next_boundary),
            ):
                heapq.heappush(
                    heap, (expected_scores[list(successor)].sum(), successor)
                )
    return np.array(
        [np.isin(range(n_boundaries), perturbation) for perturbation in selected], float
    )


class ProbeSequence:
    """The buckets to probe for one query across all tables, ordered by total squared distance to the boundaries crossed."""

    def __init__(
        self,
        projections: np.ndarray,
        multipliers: np.ndarray,
        perturbations: np.ndarray,
    ):
        slots, offsets = np.divmod(projections, 1)
        boundary_distances = np.hstack([offsets, 1 - offsets])
        sort_order = np.argsort(boundary_distances, axis=1)
        self._gaps = np.take_along_axis(boundary_distances, sort_order, 1)
        self._key_changes = np.take_along_axis(
            np.hstack([-multipliers, multipliers]), sort_order, 1
        )
        self._home_keys = (slots.astype(np.int64) * multipliers).sum(
            axis=1
        ) + np.arange(len(slots))
        self._perturbations = perturbations
        scores = self._gaps**2 @ perturbations.T
        self._by_table = (
            np.argsort(scores, axis=1)
            + len(perturbations) * np.arange(len(slots))[:, None]
        )
        self._merged = np.argsort(scores.take(self._by_table), axis=None, kind="stable")
        self._tables, self._sets = np.divmod(
            self._by_table.take(self._merged), len(perturbations)
        )

    def __len__(self) -> int:
        return len(self._tables)

    def keys(self, start: int, stop: int) -> np.ndarray:
        tables = self._tables[start:stop]
        perturbations = self._perturbations[self._sets[start:stop]].astype(np.int64)
        return self._home_keys[tables] + (
            self._key_changes[tables] * perturbations
        ).sum(axis=1)

    def needed(self, distance: float, recall: float) -> int:
        """Return the number of probes needed to find a vector ``distance`` slot widths away with probability ``recall``.

        The result may exceed the length of the sequence.
        """

        def tail_probability(boundary_distances: np.ndarray) -> np.ndarray:
            return np.interp(
                -boundary_distances / max(distance, 1e-9), _NORMAL_GRID, _NORMAL_CDF
            )

        exit_probs = tail_probability(self._gaps)
        log_same_slot = np.log(np.maximum(1 - exit_probs - exit_probs[:, ::-1], 1e-300))
        log_adjacent_slot = np.log(
            np.maximum(exit_probs - tail_probability(self._gaps + 1), 1e-300)
        )
        hit_probs = np.exp(
            log_same_slot.sum(axis=1, keepdims=True) / 2
            + (log_adjacent_slot - log_same_slot) @ self._perturbations.T
        )
        # Buckets within a table are disjoint, so their hit probabilities add; misses are independent across tables.
        log_miss_probs = np.log(
            np.maximum(1 - hit_probs.take(self._by_table).cumsum(axis=1), 1e-300)
        )
        gains = -np.diff(log_miss_probs, axis=1, prepend=0).take(self._merged)
        return (
            int(np.searchsorted(gains.cumsum(), -math.log(max(1 - recall, 1e-300)))) + 1
        )


def lifted_distance(inner_product: float, query: np.ndarray, scale: float) -> float:
    """Convert an inner product with ``query`` to a distance on the unit sphere, given the maximum vector norm ``scale``."""
    return math.sqrt(max(2 - 2 * inner_product / np.linalg.norm(query) / scale, 0))


class LshTables:
    """Hash functions for vectors with norm at most ``scale``, using slots of size ``width`` on the unit sphere.

    ``shape`` is (tables, projections per table, dimensions). Bucket keys differ between tables.
    """

    def __init__(
        self,
        shape: tuple[int, int, int],
        n_probes: int,
        scale: float,
        width: float,
        seed: int,
    ):
        rng = np.random.default_rng(seed)
        self._scale = scale
        self._directions = rng.standard_normal(shape) / width
        self._upward = rng.standard_normal(shape[:2]) / width
        self._shifts = rng.random(shape[:2])
        self._multipliers = rng.integers(1 << 62, size=shape[:2])
        self._perturbations = generate_perturbation_sets(shape[1], n_probes)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        scaled = vectors / self._scale
        lift_coords = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))[
            :, None, None
        ]
        projections = (
            np.tensordot(scaled, self._directions, (1, 2))
            + lift_coords * self._upward
            + self._shifts
        )
        return (np.floor(projections).astype(np.int64) * self._multipliers).sum(
            axis=2
        ) + np.arange(len(self._shifts))

    def sequence(self, query: np.ndarray) -> ProbeSequence:
        projections = self._directions @ (query / np.linalg.norm(query)) + self._shifts
        return ProbeSequence(projections, self._multipliers, self._perturbations)
