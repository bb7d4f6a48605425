"""Bucketed top-k vector search that compares each query only with the vectors in the buckets it probes.

Buckets are hash-partitioned into *cells* small enough to fit in a task's memory. Each vector or query is shuffled once
to every cell that holds one of its buckets. A skewed bucket is salted across several cells, and its queries are
replicated to all of them. A task keeps one cell's vectors in memory and streams that cell's queries, so any number of
queries can probe the same bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from waitwatch.llm.arrays import (
    hash_combine,
    from_binary,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
    mix64,
    to_list_array,
)
from waitwatch.llm.exchange import Batches, PortableBroadcast

# Cap the number of salted buckets to limit the size of the broadcast routing table.
MAX_SKEWED_BUCKETS = 1 << 20
MATCHES_SCHEMA = "query_id long, vec_id long, score double"

_ROUTED_SCHEMA = (
    "cell long, is_query boolean, vec_id long, values binary, keys array<long>"
)
_VECTOR_BATCH_SIZE = 1024
_QUERY_BATCH_SIZE = 16

# Maps a batch to its concatenated bucket keys and the number of keys per row.
BucketFunction = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class VectorSpace:
    """Storage format of fixed-length vectors, whose ``values`` hold raw bytes in their original ``precision``."""

    dimensions: int
    precision: str

    def matrix(self, values: pa.Array) -> np.ndarray:
        return (
            from_binary(values)[0]
            .view(self.precision)
            .reshape(-1, self.dimensions)
            .astype(np.float64)
        )


def _slice_batches(batches: Batches, batch_size: int) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, batch_size)
        for batch in batches
        for start in range(0, len(batch), batch_size)
    )


class Cell:
    """In-memory inverted index of one cell's vectors, stored as a single member array sorted by bucket key."""

    def __init__(self, batch: pa.RecordBatch, space: VectorSpace):
        self._ids = batch["vec_id"].to_numpy()
        self._vectors = space.matrix(batch["values"])
        self._space = space
        keys = batch["keys"].flatten().to_numpy()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._members = segment_ids(batch["keys"].value_lengths().to_numpy())[order]
        self._rough = (
            self._vectors / np.linalg.norm(self._vectors, axis=1).max()
        ).astype(np.float32)

    def answer(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return each query's top ``k`` matches by exact inner product, across its buckets in this cell."""
        keys = queries["keys"].flatten().to_numpy()
        key_offsets = lengths_to_offsets(queries["keys"].value_lengths().to_numpy())
        starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - starts
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = self._space.matrix(queries["values"])
        matches = [(query_ids[:0], query_ids[:0], np.zeros(0))]
        for i in np.flatnonzero(np.diff(lengths_to_offsets(bucket_sizes)[key_offsets])):
            key_slice = slice(key_offsets[i], key_offsets[i + 1])
            is_member = np.zeros(len(self._ids), bool)
            is_member[
                self._members[concat_ranges(starts[key_slice], bucket_sizes[key_slice])]
            ] = True
            candidates = np.flatnonzero(is_member)
            candidates = self._contenders(
                candidates[self._ids[candidates] != query_ids[i]], query_vectors[i], k
            )
            # Unlike matmul, einsum sums every row in the same order, so identical vectors get identical scores.
            scores = np.einsum(
                "ij,j->i", self._vectors.take(candidates, axis=0), query_vectors[i]
            )
            top_k = np.lexsort((self._ids[candidates], -scores))[:k]
            matches.append(
                (
                    np.full(len(top_k), query_ids[i]),
                    self._ids[candidates[top_k]],
                    scores[top_k],
                )
            )
        return pa.record_batch(
            [np.concatenate(column) for column in zip(*matches)],
            ["query_id", "vec_id", "score"],
        )

    def _contenders(
        self, candidates: np.ndarray, query: np.ndarray, k: int
    ) -> np.ndarray:
        """Prefilter ``candidates`` to the possible top ``k`` using float32 scores, with a margin for rounding error."""
        if len(candidates) <= k:
            return candidates
        unit_query = (query / np.linalg.norm(query)).astype(np.float32)
        blocks = np.array_split(candidates, len(candidates) // _VECTOR_BATCH_SIZE + 1)
        approx_scores = np.concatenate(
            [self._rough.take(block, axis=0) @ unit_query for block in blocks]
        )
        return candidates[
            approx_scores
            >= np.partition(approx_scores, -k)[-k]
            - 2 * (len(unit_query) + 2) * np.finfo(np.float32).eps
        ]


@dataclass(frozen=True)
class BucketRouting:
    """Maps buckets to ``cells``. ``crowded`` holds the sorted keys of skewed buckets and ``parts`` their salt counts."""

    cells: int
    crowded: np.ndarray
    parts: np.ndarray

    @classmethod
    def over(
        cls,
        vectors_df: DataFrame,
        bucket_fn: BucketFunction,
        num_entries: int,
        entries_per_cell: int,
    ) -> BucketRouting:
        """Build the routing for ``num_entries`` total (vector, bucket) pairs, with at least one cell per core."""

        def count_bucket_sizes(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    list(np.unique(bucket_fn(batch)[0], return_counts=True)),
                    ["key", "size"],
                )

        skew_threshold = max(
            entries_per_cell // 2, num_entries // MAX_SKEWED_BUCKETS, 1
        )
        sizes_df = (
            vectors_df.mapInArrow(count_bucket_sizes, "key long, size long")
            .groupBy("key")
            .agg(F.sum("size").alias("size"))
        )
        skewed_buckets = (
            sizes_df.filter(col("size") > skew_threshold).toArrow().sort_by("key")
        )
        num_cells = max(
            num_entries // entries_per_cell + 1,
            vectors_df.sparkSession.sparkContext.defaultParallelism,
        )
        return cls(
            num_cells,
            skewed_buckets["key"].to_numpy(),
            skewed_buckets["size"].to_numpy() // skew_threshold + 1,
        )

    def routed(
        self, batch: pa.RecordBatch, bucket_fn: BucketFunction, is_query: bool
    ) -> pa.RecordBatch:
        """Replicate each row once per target cell, along with its bucket ``keys`` for that cell."""
        keys, counts = bucket_fn(batch)
        row_idx, skew_idx = segment_ids(counts), np.searchsorted(self.crowded, keys)
        num_salts = np.where(
            np.append(self.crowded, 0)[skew_idx] == keys,
            np.append(self.parts, 1)[skew_idx],
            1,
        )
        if is_query:
            row_idx, keys, salt = (
                np.repeat(row_idx, num_salts),
                np.repeat(keys, num_salts),
                concat_ranges(0, num_salts),
            )
        else:
            salt = mix64(batch["vec_id"].to_numpy()[row_idx]).view(np.int64) % num_salts
        row_cell_keys = (
            row_idx * self.cells + hash_combine(salt, keys).view(np.int64) % self.cells
        )
        order = np.argsort(row_cell_keys)
        starts, lengths = run_starts_and_lengths(run_start_mask(row_cell_keys[order]))
        row_idx, cell = np.divmod(row_cell_keys[order[starts]], self.cells)
        payload = {name: batch[name].take(row_idx) for name in ("vec_id", "values")}
        key_lists = to_list_array(pa.array(keys[order]), lengths)
        return pa.record_batch(
            {
                "cell": cell,
                "is_query": np.full(len(row_idx), is_query),
                **payload,
                "keys": key_lists,
            }
        )


def _split_by_cell_and_side(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split sorted batches into runs keyed by ``2 * cell`` for vectors and ``2 * cell + 1`` for queries."""
    for batch in batches:
        group_keys = 2 * batch["cell"].to_numpy() + batch["is_query"].to_numpy(
            zero_copy_only=False
        )
        yield from (
            (group_keys[start], batch.slice(start, length))
            for start, length in zip(
                *run_starts_and_lengths(run_start_mask(group_keys))
            )
        )


def search_buckets(
    vectors_df: DataFrame,
    vector_bucket_fn: BucketFunction,
    queries_df: DataFrame,
    query_bucket_fn: BucketFunction,
    routing: BucketRouting,
    space: VectorSpace,
    k: int,
) -> DataFrame:
    """Return each query's top ``k`` matches in every cell it probes, as ``MATCHES_SCHEMA`` rows."""
    routing_bc = PortableBroadcast(vectors_df.sparkSession, routing)

    def route_to_cells(
        df: DataFrame, bucket_fn: BucketFunction, is_query: bool
    ) -> DataFrame:
        def route_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(
                batches, _QUERY_BATCH_SIZE if is_query else _VECTOR_BATCH_SIZE
            ):
                yield routing_bc.value.routed(batch, bucket_fn, is_query)

        return df.mapInArrow(route_batches, _ROUTED_SCHEMA)

    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        loaded_key = cell = None
        for group_key, runs in groupby(
            _split_by_cell_and_side(batches), lambda run: run[0]
        ):
            if group_key % 2 == 0:
                loaded_key, cell = group_key, Cell(
                    pa.concat_batches([batch for _, batch in runs]), space
                )
            elif group_key - 1 == loaded_key:
                yield from (cell.answer(batch, k) for _, batch in runs)

    routed_df = route_to_cells(vectors_df, vector_bucket_fn, False).union(
        route_to_cells(queries_df, query_bucket_fn, True)
    )
    # These partitions are small but compute-heavy, so they must not be coalesced by size.
    partitioned_df = routed_df.repartitionById(
        routing.cells, col("cell").cast("int")
    ).sortWithinPartitions("cell", "is_query")
    return partitioned_df.mapInArrow(search_partition, MATCHES_SCHEMA)
