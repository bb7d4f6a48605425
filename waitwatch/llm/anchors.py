"""Hamming-distance similarity join on 64-bit fingerprints, using the anchor-points algorithm (Afrati et al., 2012).

Anchors are the codewords of a covering code, so every value has a *home* anchor within the covering radius. Any
value within ``t`` bits of it is within radius + ``t`` of that anchor. Each fingerprint is therefore replicated as a
*probe* to all anchors in that range, and each anchor compares its probes with its home fingerprints.

A radius-1 code over all 64 bits would need 130,000 replicas per fingerprint for a distance of 4, so the two halves
are covered separately: if fingerprints differ in at most 4 bits, either the high halves differ in at most 2 or the
low halves in at most 1. The code is the perfect (31, 26) Hamming code plus one free bit, with 2**27 anchors and
radius 1. This gives 188 replicas on average, with no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from waitwatch.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    segment_ids,
    slices_by_weight,
    concat_ranges,
    mix64,
)
from waitwatch.llm.exchange import Batches, shuffle_records, histogram

COVERING_RADIUS = 1
# Target number of replicas per anchor bucket. A bucket is split if it gets twice that many, or if its home
# fingerprints exceed MAX_BUCKET_HOMES.
MAX_BUCKET_REPLICAS = 400_000
MAX_BUCKET_HOMES = 8192
# Caps the size of the broadcast bucket table. Beyond this limit, buckets are split as if they were skewed.
MAX_BUCKETS = 1 << 24

_REPLICA_DTYPE = np.dtype([("anchor", "<u4"), ("fingerprint", "<u8"), ("at_home", "?")])
_CHUNK_SIZE = 1 << 18


def syndromes(values: np.ndarray) -> np.ndarray:
    """Return each 32-bit value's syndrome: the XOR of its set bit positions. Anchors have syndrome 0."""
    result = np.zeros(len(values), np.uint32)
    for position in range(1, 32):
        result ^= (values >> position & 1) * position
    return result


class CoveringCode:
    """Covering code over one 32-bit half of a fingerprint, for matching halves within ``threshold`` bits."""

    def __init__(self, half: int, threshold: int):
        self.half = half
        weights = range(COVERING_RADIUS + threshold + 1)
        flip_masks = np.array(
            [
                sum(1 << bit for bit in bits)
                for n in weights
                for bits in combinations(range(32), n)
            ],
            "u4",
        )
        # A mask maps a value to an anchor iff their syndromes match. The lowest-weight mask gives the home anchor.
        self._flips = flip_masks[np.argsort(syndromes(flip_masks), kind="stable")]
        self._counts = np.bincount(syndromes(flip_masks))
        self.replicas = math.ceil(self._counts.mean())

    def replicate(self, fingerprints: np.ndarray, at_home: bool) -> np.ndarray:
        """Replicate each fingerprint to its home anchor if ``at_home``, otherwise to every anchor in range."""
        values = (fingerprints >> (32 * self.half)).astype(np.uint32)
        syndrome = syndromes(values)
        counts = np.ones(len(values), np.int64) if at_home else self._counts[syndrome]
        replicas = np.empty(counts.sum(), _REPLICA_DTYPE)
        replicas["anchor"] = (
            np.repeat(values, counts)
            ^ self._flips[
                concat_ranges(lengths_to_offsets(self._counts)[syndrome], counts)
            ]
        )
        replicas["fingerprint"] = np.repeat(fingerprints, counts)
        replicas["at_home"] = at_home
        return replicas


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge new edges into the union-find ``roots`` and return the smallest node in each node's component."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _spanning_edges(replicas: np.ndarray, max_distance: int) -> pa.Table:
    """Compare each anchor's probes with its home fingerprints and return edges spanning each connected component."""
    homes = replicas.compress(replicas["at_home"])
    probes = replicas.compress(~replicas["at_home"])
    homes = homes.take(np.argsort(homes["anchor"]))
    anchors = homes["anchor"].copy()
    starts = np.searchsorted(anchors, probes["anchor"])
    matched = np.flatnonzero(np.append(anchors, 0)[starts] == probes["anchor"])
    probes = probes.take(matched)
    starts = starts[matched]
    counts = np.searchsorted(anchors, probes["anchor"], "right") - starts

    nodes, node_ids = np.unique(
        np.concatenate([homes["fingerprint"], probes["fingerprint"]]),
        return_inverse=True,
    )
    roots = np.arange(len(nodes))
    for chunk in slices_by_weight(counts, _CHUNK_SIZE):
        home_ids = node_ids[concat_ranges(starts[chunk], counts[chunk])]
        probe_ids = np.repeat(node_ids[len(homes) :][chunk], counts[chunk])
        is_match = np.bitwise_count(nodes[home_ids] ^ nodes[probe_ids]) <= max_distance
        roots = _union_components(roots, home_ids[is_match], probe_ids[is_match])
    has_parent = roots != np.arange(len(nodes))
    nodes = nodes.view(np.int64)
    return pa.table({"one": nodes[has_parent], "other": nodes[roots[has_parent]]})


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    bucket_replicas: int = MAX_BUCKET_REPLICAS,
    bucket_homes: int = MAX_BUCKET_HOMES,
) -> DataFrame:
    """Return edges ``(one, other)`` between distinct ``fingerprint`` values, with the same connectivity as all matches.

    Replicas are counted before the shuffle. A skewed bucket, such as one holding a large cluster of near-duplicates,
    is split into a grid of tasks that compares every shard of its home fingerprints with every shard of its probes.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("the distance must lie between 0 and 7 bits")
    thresholds = {1: max_distance // 2, 0: (max_distance - 1) // 2}
    codes = [
        CoveringCode(half, threshold)
        for half, threshold in thresholds.items()
        if threshold >= 0
    ]
    replication_factor = sum(code.replicas for code in codes)
    num_fingerprints = fingerprints_df.count()
    required_buckets = [
        max(
            num_fingerprints * code.replicas // bucket_replicas,
            2 * num_fingerprints // bucket_homes,
        )
        for code in codes
    ]
    buckets_per_code = [
        min(buckets + 1, MAX_BUCKETS // 2) for buckets in required_buckets
    ]

    def generate_replicas(
        batches: Batches,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for chunk in slices_by_weight(
                np.full(len(values), replication_factor), _CHUNK_SIZE
            ):
                for code, num_buckets, offset in zip(
                    codes, buckets_per_code, lengths_to_offsets(buckets_per_code)
                ):
                    for at_home in (False, True):
                        replicas = code.replicate(values[chunk], at_home)
                        yield replicas, offset + (
                            (replicas["anchor"] * HASH_MULTIPLIER >> 32) * num_buckets
                            >> 32
                        ).view("i8"), at_home

    def get_histogram_bins(batches: Batches) -> Iterator[np.ndarray]:
        return (
            2 * buckets + at_home for _, buckets, at_home in generate_replicas(batches)
        )

    # Replication greatly expands the input, so base the partition count on the expanded size.
    fingerprints_df = fingerprints_df.repartition(
        num_fingerprints * replication_factor // (8 * MAX_BUCKET_REPLICAS) + 1
    )
    bucket_sizes = histogram(
        fingerprints_df, get_histogram_bins, 2 * sum(buckets_per_code)
    ).reshape(-1, 2)
    shard_counts = (bucket_sizes // [2 * bucket_replicas, bucket_homes] + 1).astype(
        np.int32
    )
    shard_counts_bc = fingerprints_df.sparkSession.sparkContext.broadcast(shard_counts)

    def route_replicas(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        grid_cols, grid_rows = shard_counts_bc.value.T.astype(np.int64)
        grid_offsets = lengths_to_offsets(grid_rows * grid_cols)
        for replicas, buckets, at_home in generate_replicas(batches):
            num_shards, num_copies = (
                (grid_rows[buckets], grid_cols[buckets])
                if at_home
                else (grid_cols[buckets], grid_rows[buckets])
            )
            shard = (mix64(replicas["fingerprint"]) >> 32).view(
                np.int64
            ) * num_shards >> 32
            for chunk in slices_by_weight(num_copies, _CHUNK_SIZE):
                indices = chunk.start + segment_ids(num_copies[chunk])
                other_shard = concat_ranges(0, num_copies[chunk])
                row, column = (
                    (shard[indices], other_shard)
                    if at_home
                    else (other_shard, shard[indices])
                )
                yield replicas.take(indices), grid_offsets[
                    buckets[indices]
                ] + row * grid_cols[buckets[indices]] + column

    def find_edges(_: int, raw_bytes: np.ndarray) -> pa.Table:
        return _spanning_edges(raw_bytes.view(_REPLICA_DTYPE), max_distance)

    return shuffle_records(
        fingerprints_df,
        route_replicas,
        find_edges,
        "one long, other long",
        full_buckets=int(shard_counts.prod(axis=1).sum()),
    )
