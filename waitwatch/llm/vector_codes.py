"""Vector compression to a few bytes each, using product quantization (Jégou et al., 2011) in exact integer arithmetic.

Vectors are split into subvectors, and k-means over all vectors trains one codebook per subspace. Each iteration is a
single pass: tasks assign their subvectors to centroids, write them back with their ``adaptive_bounds``, and append
one row of per-centroid partial sums. Only these sums are shuffled, and the driver holds only the codebooks. Integer
addition is order-independent, so the result does not depend on how the vectors are partitioned.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    exists,
    floor,
    greatest,
    lit,
    posexplode,
    size,
    struct,
    transform,
)

from waitwatch.llm.adaptive_bounds import (
    Bounds,
    choose_bound_count,
    to_bfloat16,
    squared_distances,
    from_bfloat16,
)
from waitwatch.llm.arrays import from_binary, to_binary, to_list_array
from waitwatch.llm.corpus import unpack_documents
from waitwatch.llm.exchange import Batches
from waitwatch.storage import interim_tables, stage

# Limits memory use: an exhaustive search holds 256 distances per vector.
_VECTORS_PER_BATCH = 2048
_STATE_COLUMN_TYPES = {
    "near": "binary",
    "lower": "binary",
    "code": "binary",
    "error": "long",
    "tally": "array<long>",
}
_IS_VECTOR = "error IS NOT NULL"


@dataclass(frozen=True)
class QuantizerConfig:
    """Product quantization settings.

    Components are multiplied by ``scale`` and floored. Each of the ``parts`` subvectors is encoded as one byte, so a
    codebook has at most 256 ``entries`` (centroids).

    Each subvector stores at most ``most_bounds`` three-byte distance bounds between iterations. The bounds do not
    affect the result.
    """

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: int = 1024
    most_bounds: int = 32

    def __post_init__(self) -> None:
        if (
            min(self.parts, self.entries, self.scale, self.most_bounds) < 1
            or self.entries > 256
        ):
            raise ValueError(
                "a quantizer needs positive settings and at most 256 entries"
            )


@dataclass(frozen=True)
class IterationStats:
    """Pruning statistics for one k-means iteration that used ``bounds`` distance bounds per subvector.

    Counts the subvectors resolved by the bounds alone (``settled``), by checking only the centroids tracked in the
    bounds (``verified``), or by exhaustive search (``searched``).
    """

    bounds: int
    settled: int
    verified: int
    searched: int


@dataclass(frozen=True)
class CompressionResult:
    """Trained codebooks and the encoded vectors.

    ``codes`` has a ``code`` of one byte per subvector and the squared reconstruction ``error``, in scaled units.
    ``codebooks`` is indexed by subspace, centroid and subvector component.
    """

    codes: DataFrame
    codebooks: np.ndarray
    rounds: list[IterationStats]
    dimensions: int
    scale: int

    def decoded(self, code: Column | str = "code") -> Column:
        """Reconstruct the vector from its code. Returns null for a null code."""
        codebooks = self.codebooks / self.scale
        dimensions = self.dimensions

        def decode(codes: pa.Array) -> pa.Array:
            num_subspaces, _, subspace_dim = codebooks.shape
            subvectors = codebooks[
                np.arange(num_subspaces),
                from_binary(codes)[0].reshape(-1, num_subspaces),
            ]
            components = subvectors.reshape(
                len(subvectors), num_subspaces * subspace_dim
            )[:, :dimensions]
            lengths = dimensions * codes.is_valid().to_numpy(zero_copy_only=False)
            return pc.if_else(
                codes.is_null(),
                None,
                to_list_array(pa.array(components.ravel()), lengths),
            )

        return arrow_udf(decode, "array<double>")(code)

    def encode(
        self, vectors: DataFrame, carried: Sequence[str] = ("vec_id",)
    ) -> DataFrame:
        """Encode new vectors in the format of ``codes``, in one pass with no shuffle. The codebooks are not updated.

        Invalid vectors are dropped as in ``compress_vectors``, as are those whose length is not ``dimensions``.
        """
        scaled_df = _scale_and_pad(
            vectors,
            carried,
            self.dimensions,
            QuantizerConfig(parts=len(self.codebooks), scale=self.scale),
        )
        return _AssignmentPass(self.codebooks, width=1).codes(
            _with_initial_state(scaled_df)
        )


@dataclass(frozen=True)
class _AssignmentPass:
    """One k-means assignment step against ``codebooks``, keeping ``width`` bounds per subvector.

    The bounds stored in the input state refer to ``earlier``, the previous iteration's codebooks.
    """

    codebooks: np.ndarray
    width: int
    earlier: np.ndarray | None = None

    def over(self, state: DataFrame) -> DataFrame:
        """Return the next state. Each task's last row holds its partial aggregates in ``tally`` instead of a vector."""
        return state.mapInArrow(self._assign, state.schema.toNullable())

    def codes(self, state: DataFrame) -> DataFrame:
        """Return each vector's passthrough columns with its ``code`` and ``error`` under these codebooks."""
        return unpack_documents(
            self.over(state).filter(_IS_VECTOR),
            {name: col(name) for name in ("code", "error")},
        )

    def outcome(
        self, state: DataFrame, max_bounds: int
    ) -> tuple[_AssignmentPass, IterationStats]:
        """Update the centroids from this pass's output ``state``, and return the next pass and this pass's stats."""
        totals_df = (
            state.select(posexplode("tally"))
            .groupBy("pos")
            .agg(F.sum("col").alias("total"))
        )
        flat_totals = totals_df.toArrow().sort_by("pos")["total"].to_numpy()
        failure_histogram = flat_totals[: self.width + 1]
        totals = flat_totals[self.width + 1 :].reshape(*self.codebooks.shape[:2], -1)
        counts, sums = totals[:, :, :1], totals[:, :, 1:]
        new_codebooks = np.where(
            counts > 0, sums // np.maximum(counts, 1), self.codebooks
        )
        stats = IterationStats(
            self.width,
            int(failure_histogram[0]),
            int(failure_histogram[1:-1].sum()),
            int(failure_histogram[-1]),
        )
        return (
            _AssignmentPass(
                new_codebooks,
                min(choose_bound_count(failure_histogram), max_bounds),
                self.codebooks,
            ),
            stats,
        )

    def _bounds(
        self, batch: pa.RecordBatch, points: np.ndarray, subspace: int
    ) -> tuple[Bounds, np.ndarray]:
        centroids = self.codebooks[subspace]
        if self.earlier is None:
            return Bounds.measured(points, centroids, self.width), np.full(
                len(points), self.width
            )
        nearest, lower_bounds = (
            from_binary(batch[name])[0]
            .view(dtype)
            .reshape(len(batch), len(self.codebooks), -1)[:, subspace]
            for name, dtype in (("near", "u1"), ("lower", "<u2"))
        )
        stored_bounds = Bounds(nearest, from_bfloat16(lower_bounds)).loosened(
            self.earlier[subspace], centroids
        )
        return stored_bounds.resized(self.width).reassigned(points, centroids)

    def _assign(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        num_subspaces, num_centroids, subspace_dim = self.codebooks.shape
        failure_histogram = np.zeros(self.width + 1, np.int64)
        totals = np.zeros((num_subspaces, num_centroids, 1 + subspace_dim), np.int64)
        output_batch = None
        for batch in _split_batches(batches):
            vectors = (
                batch["scaled"]
                .flatten()
                .to_numpy()
                .astype(np.int64)
                .reshape(len(batch), num_subspaces, subspace_dim)
            )
            bounds, failure_counts = zip(
                *(
                    self._bounds(batch, vectors[:, subspace], subspace)
                    for subspace in range(num_subspaces)
                )
            )
            nearest, lower_bounds = (
                np.stack([getattr(b, name) for b in bounds], axis=1)
                for name in ("near", "lower")
            )
            assignments = np.arange(num_subspaces), nearest[:, :, 0]
            failure_histogram += np.bincount(
                np.concatenate(failure_counts), minlength=len(failure_histogram)
            )
            np.add.at(totals, assignments, np.insert(vectors, 0, 1, axis=2))
            state = {
                "near": _rows_to_binary(nearest),
                "lower": _rows_to_binary(to_bfloat16(lower_bounds)),
                "code": _rows_to_binary(nearest[:, :, 0]),
                "error": squared_distances(vectors, self.codebooks[assignments]).sum(
                    axis=1
                ),
                "tally": pa.nulls(len(batch), pa.list_(pa.int64())),
            }
            output_batch = pa.record_batch(
                {"doc": batch["doc"], "scaled": batch["scaled"], **state}
            )
            yield output_batch
        if output_batch is not None:
            yield pa.RecordBatch.from_pylist(
                [{"tally": np.append(failure_histogram, totals)}], output_batch.schema
            )


def _split_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, _VECTORS_PER_BATCH)
        for batch in batches
        for offset in range(0, len(batch), _VECTORS_PER_BATCH)
    )


def _rows_to_binary(values: np.ndarray) -> pa.Array:
    return to_binary(values.ravel(), np.full(len(values), values[0].size))


def _embedding() -> Column:
    return col("embedding").cast("array<double>")


def _filter_in_range(vectors: DataFrame, scale: int, max_magnitude: float) -> DataFrame:
    """Keep vectors whose components are all non-null and within ``max_magnitude`` after scaling."""
    magnitude = greatest(array_max(_embedding()), -array_min(_embedding())) * scale
    return vectors.filter(
        (magnitude <= max_magnitude)
        & ~exists(_embedding(), lambda component: component.isNull())
    )


def _most_common_length(vectors: DataFrame, scale: int) -> int:
    length_counts = (
        _filter_in_range(vectors, scale, sys.float_info.max)
        .groupBy(size(_embedding()).alias("length"))
        .count()
    )
    return length_counts.agg(F.max(struct("count", "length"))["length"]).first()[0] or 0


def _scale_and_pad(
    vectors: DataFrame, carried: Sequence[str], dimensions: int, config: QuantizerConfig
) -> DataFrame:
    """Return the valid vectors, ``scaled`` to integers and zero-padded to a multiple of the subvector count."""
    max_magnitude = math.isqrt((1 << 61) // max(dimensions, 1)) - 1
    scaled = transform(
        _embedding(), lambda component: floor(component * config.scale).cast("int")
    )
    padded = concat(scaled, array_repeat(lit(0), -dimensions % config.parts))
    valid_df = _filter_in_range(vectors, config.scale, max_magnitude).filter(
        size(_embedding()) == dimensions
    )
    return valid_df.select(
        "vec_id", struct(*carried).alias("doc"), padded.alias("scaled")
    )


def _with_initial_state(df: DataFrame) -> DataFrame:
    return df.select(
        "doc",
        "scaled",
        *(
            lit(None).cast(dtype).alias(name)
            for name, dtype in _STATE_COLUMN_TYPES.items()
        ),
    )


def compress_vectors(
    vectors: DataFrame,
    config: QuantizerConfig = QuantizerConfig(),
    carried: Sequence[str] = ("vec_id",),
) -> CompressionResult:
    """Train codebooks on the ``embedding`` column and encode each vector, passing through the ``carried`` columns.

    Codebooks are initialized from the vectors with the smallest ``vec_id``, and have fewer centroids if there are too
    few vectors. Each iteration assigns every subvector to its nearest centroid, breaking ties by lowest index, and
    updates the centroid of each non-empty cluster to its floored mean. A final assignment pass produces the codes.

    A vector is dropped from both training and output if it is null or empty, has a null or non-finite component, or
    does not have the most common length. It is also dropped if a squared distance could overflow 64 bits: with the
    defaults and 64 dimensions, that requires a component magnitude above 185,000. Vectors are zero-padded if their
    length is not divisible by the number of subvectors. Null ids sort last, duplicate ids are ordered by vector, and
    duplicate rows are each counted. Empty input produces no codes and empty codebooks. Passthrough columns named
    ``code`` or ``error`` are overwritten.
    """
    dimensions = _most_common_length(vectors, config.scale)
    scaled_df = _scale_and_pad(vectors, carried, dimensions, config)
    seeds = (
        scaled_df.orderBy(asc_nulls_last("vec_id"), "scaled")
        .select("scaled")
        .limit(config.entries)
        .toArrow()
    )
    shape = len(seeds), config.parts, math.ceil(dimensions / config.parts)
    max_bounds = min(config.most_bounds, len(seeds))
    assignment_pass = _AssignmentPass(
        np.array(seeds["scaled"].to_pylist(), np.int64).reshape(shape).swapaxes(0, 1),
        max_bounds,
    )

    state = _with_initial_state(scaled_df)
    iteration_stats = []
    with ExitStack() as cleanup_stack:
        for _ in range(config.rounds if len(seeds) else 0):
            # Release the previous iteration's state as soon as the next one is materialized.
            with cleanup_stack.pop_all():
                next_state = cleanup_stack.enter_context(
                    interim_tables(vectors.sparkSession)
                )(assignment_pass.over(state))
            assignment_pass, stats = assignment_pass.outcome(next_state, max_bounds)
            state = next_state.filter(_IS_VECTOR)
            iteration_stats.append(stats)
        codes = stage(assignment_pass.codes(state))
    return CompressionResult(
        codes, assignment_pass.codebooks, iteration_stats, dimensions, config.scale
    )
