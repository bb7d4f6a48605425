"""Nearest-centroid reassignment that uses distance bounds to skip most distance computations.

Implements the assignment step of Drake and Hamerly, "Accelerated k-means with adaptive distance bounds" (2012). Points
and centroids (codebook entries) are integer vectors. Bounds are conservatively rounded floats used only for pruning.
The remaining candidates are compared by exact squared distance, so the result matches an exhaustive search.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Safety margin, well above the relative error of any floating-point operation below.
_EPSILON = 2.0**-20
_MAX_DISTANCE = np.iinfo(np.int64).max
# The bound count is tuned to cover this fraction of the points resolved without a full search.
_TARGET_COVERAGE = 0.99


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the exact squared Euclidean distances between corresponding rows."""
    differences = left - right
    return np.einsum("...i,...i->...", differences, differences)


def _pairwise_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return all point-to-centroid squared distances. Uses float64 for speed when sums fit exactly in 53 bits."""
    max_abs = int(max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0)))
    dtype = np.float64 if points.shape[1] * max_abs**2 < 1 << 53 else np.int64
    sq_dists = (points.astype(dtype) @ (-2 * centroids.T).astype(dtype)).astype(
        np.int64
    )
    sq_dists += squared_distances(points, 0)[:, None]
    sq_dists += squared_distances(centroids, 0)
    return sq_dists


def _suffix_minimum(lower: np.ndarray) -> np.ndarray:
    """Return the row-wise suffix minimum, so each bound also holds for the centroids covered by later bounds."""
    return np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]


def to_bfloat16(lower: np.ndarray) -> np.ndarray:
    """Encode lower bounds as bfloat16 (the upper 16 bits of a float32) for storage, rounding down."""
    return (
        (np.maximum(lower, 0) * (1 - _EPSILON)).astype(np.float32).view(np.uint32) >> 16
    ).astype("<u2")


def from_bfloat16(encoded: np.ndarray) -> np.ndarray:
    return (encoded.astype(np.uint32) << 16).view(np.float32).astype(np.float64)


@dataclass(frozen=True)
class Bounds:
    """Each point's ``near`` centroids, nearest first, and the same number of ``lower`` bounds in ascending order.

    No centroid outside ``near[:, : z + 1]`` is closer than ``lower[:, z]``. The last bound is therefore the outer
    bound, which covers all unlisted centroids.
    """

    near: np.ndarray
    lower: np.ndarray

    @classmethod
    def measured(
        cls, points: np.ndarray, centroids: np.ndarray, num_bounds: int
    ) -> Bounds:
        """Compute tight bounds by exhaustive search. Requires at least ``num_bounds`` centroids."""
        sq_dists = _pairwise_squared_distances(points, centroids)
        sq_dists[np.arange(len(points)), sq_dists.argmin(axis=1)] = -1
        if num_bounds == len(centroids):
            sq_dists = np.pad(sq_dists, ((0, 0), (0, 1)), constant_values=_MAX_DISTANCE)
        closest = np.argpartition(sq_dists, num_bounds, axis=1)[:, : num_bounds + 1]
        sq_dists = np.take_along_axis(sq_dists, closest, axis=1)
        near = np.take_along_axis(closest, np.argsort(sq_dists, axis=1), axis=1)
        return cls(
            near[:, :-1].astype(np.uint8),
            np.sqrt(np.sort(sq_dists, axis=1)[:, 1:]) * (1 - _EPSILON),
        )

    def resized(self, num_bounds: int) -> Bounds:
        """Truncate to ``num_bounds``, or pad by repeating the outer bound until the next full search."""
        columns = np.minimum(np.arange(num_bounds), self.near.shape[1] - 1)
        return Bounds(self.near[:, columns], self.lower[:, columns])

    def loosened(self, old_centroids: np.ndarray, new_centroids: np.ndarray) -> Bounds:
        """Relax the bounds using the triangle inequality so they remain valid after the centroids move."""
        shifts = np.sqrt(squared_distances(old_centroids, new_centroids)) * (
            1 + _EPSILON
        )
        drift = np.column_stack(
            [shifts[self.near[:, 1:]], np.full(len(self.near), shifts.max())]
        )
        return Bounds(self.near, _suffix_minimum(self.lower - drift))

    def reassigned(
        self, points: np.ndarray, centroids: np.ndarray
    ) -> tuple[Bounds, np.ndarray]:
        """Return updated bounds with the nearest centroid first, and each point's count of bounds that failed to prune.

        A point keeps its centroid if no bound failed, and gets a full search if all failed. Otherwise, distances are
        computed only for the centroids inside the first bound that holds. Ties go to the lower index.
        """
        near = self.near.copy()
        lower = self.lower.copy()
        num_bounds = self.near.shape[1]
        upper = np.sqrt(squared_distances(points, centroids[near[:, 0]])) * (
            1 + _EPSILON
        )
        num_failed = (lower <= upper[:, None]).sum(axis=1)

        ambiguous = np.flatnonzero((0 < num_failed) & (num_failed < num_bounds))
        columns = np.arange(num_bounds)
        candidates = near[ambiguous]
        is_candidate = columns <= num_failed[ambiguous, None]
        sq_dists = np.full(candidates.shape, _MAX_DISTANCE)
        sq_dists[is_candidate] = squared_distances(
            points[np.repeat(ambiguous, num_failed[ambiguous] + 1)],
            centroids[candidates[is_candidate]],
        )
        order = np.lexsort([np.where(is_candidate, candidates, columns), sq_dists])
        near[ambiguous] = np.take_along_axis(candidates, order, axis=1)
        tight_bounds = np.sqrt(
            np.take_along_axis(sq_dists, np.roll(order, -1, axis=1), axis=1)
        ) * (1 - _EPSILON)
        lower[ambiguous] = _suffix_minimum(
            np.where(
                columns < num_failed[ambiguous, None], tight_bounds, lower[ambiguous]
            )
        )

        needs_full_search = num_failed == num_bounds
        recomputed = Bounds.measured(points[needs_full_search], centroids, num_bounds)
        near[needs_full_search], lower[needs_full_search] = (
            recomputed.near,
            recomputed.lower,
        )
        return Bounds(near, lower), num_failed


def choose_bound_count(failure_histogram: np.ndarray) -> int:
    """Choose how many bounds to keep, given the number of points with 0, 1, ... or all bounds failing.

    Returns 1.5 times the count needed by nearly all resolved points, so it grows while the last bounds are useful and
    shrinks as the centroids converge. If the bounds resolved no points, there is no signal and the count is unchanged.
    """
    cumulative_resolved = np.cumsum(failure_histogram[:-1])
    if not cumulative_resolved[-1]:
        return len(cumulative_resolved)
    num_required = (
        int(
            np.searchsorted(
                cumulative_resolved, _TARGET_COVERAGE * cumulative_resolved[-1]
            )
        )
        + 1
    )
    return num_required + (num_required + 1) // 2
