"""Batched shuffle of small fixed-width records between tasks that operate on NumPy arrays.

One Spark row per posting or suffix would cost more in overhead than the computation itself. Instead, each task
buffers several megabytes of records and emits a single packed row per destination bucket.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from waitwatch.llm.arrays import (
    from_binary,
    run_start_mask,
    run_starts_and_lengths,
    to_binary,
)
from waitwatch.session import MAX_PARTITIONS

Batches = Iterable[pa.RecordBatch]
Value = TypeVar("Value")

# More buckets require a larger buffer for each packed row to hold multiple records.
SHUFFLE_BUFFER_BYTES = 16 << 20

_POSITION_BITS = 30
_COUNT_DTYPE = np.dtype([("cell", "<u4"), ("count", "<i8")])
_CELLS_PER_BUCKET = 1 << 16


class PortableBroadcast(Generic[Value]):
    """Broadcast variable that serializes an object with its class, so executors do not need to import the class."""

    def __init__(self, spark: SparkSession, value: Value):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value = None

    @property
    def value(self) -> Value:
        if self._value is None:
            self._value = pickle.loads(self._pickled.value)
        return self._value


def _pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    # Packing each position into the low bits and sorting directly is much faster than argsort.
    sorted_keys = np.sort(
        buckets.astype(np.int64) << _POSITION_BITS | np.arange(len(buckets))
    )
    buckets = sorted_keys >> _POSITION_BITS
    starts, lengths = run_starts_and_lengths(run_start_mask(buckets))
    records = records.take(sorted_keys & ((1 << _POSITION_BITS) - 1))
    return pa.record_batch(
        {"bucket": buckets[starts], "records": to_binary(records, lengths)}
    )


def _buffer_and_pack(
    map_output: Iterable[tuple[np.ndarray, np.ndarray]], buffer_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Buffer records by width, flushing a packed batch whenever a buffer reaches ``buffer_bytes``."""
    buffers = defaultdict(list)
    buffer_sizes = defaultdict(int)

    def flush(width: int) -> pa.RecordBatch:
        del buffer_sizes[width]
        return _pack_records(*map(np.concatenate, zip(*buffers.pop(width))))

    for records, buckets in map_output:
        if len(records):
            width = records.itemsize
            buffers[width].append(
                (records.view(f"V{width}"), buckets.astype(np.int64, copy=False))
            )
            buffer_sizes[width] += records.nbytes
            if buffer_sizes[width] >= buffer_bytes:
                yield flush(width)
    yield from map(flush, list(buffers))


def shuffle_records(
    df: DataFrame,
    map_fn: Callable[[Batches], Iterator[tuple[np.ndarray, np.ndarray]]],
    reduce_fn: Callable[[int, np.ndarray], pa.Table],
    schema: str,
    buffer_bytes: int = SHUFFLE_BUFFER_BYTES,
    full_buckets: int = 0,
) -> DataFrame:
    """Map ``df`` to records, shuffle them by bucket, and return the rows from ``reduce_fn(bucket, raw_bytes)``.

    ``map_fn`` yields arrays of records along with each record's bucket. ``reduce_fn`` receives a whole bucket in no
    particular order, so ``map_fn`` must keep every bucket small enough to fit in memory. ``full_buckets`` is the
    number of buckets the records would fill. If it exceeds ``spark.sql.shuffle.partitions``, it is used as the
    partition count (up to ``MAX_PARTITIONS``) to keep task size bounded.
    """

    def pack(batches):
        return _buffer_and_pack(map_fn(batches), buffer_bytes)

    def unpack(key, table):
        return reduce_fn(
            key[0].as_py(),
            np.concatenate(
                [from_binary(chunk)[0] for chunk in table["records"].chunks]
            ),
        )

    packed_df = df.mapInArrow(pack, "bucket long, records binary")
    if full_buckets > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        packed_df = packed_df.repartition(min(full_buckets, MAX_PARTITIONS), "bucket")
    return packed_df.groupBy("bucket").applyInArrow(unpack, schema)


def histogram(
    df: DataFrame, bin_fn: Callable[[Batches], Iterator[np.ndarray]], num_bins: int
) -> np.ndarray:
    """Count how often ``bin_fn`` yields each index below ``num_bins``, pre-aggregating before the shuffle."""

    def compute_partial_counts(
        batches: Batches,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        counts = np.zeros(num_bins, np.int64)
        for bins in bin_fn(batches):
            np.add.at(counts, bins.astype(np.int64, copy=False), 1)
        nonzero_bins = np.flatnonzero(counts)
        yield np.rec.fromarrays(
            [nonzero_bins, counts[nonzero_bins]], dtype=_COUNT_DTYPE
        ), nonzero_bins // _CELLS_PER_BUCKET

    def merge_counts(bucket: int, raw_bytes: np.ndarray) -> pa.Table:
        records = raw_bytes.view(_COUNT_DTYPE)
        counts = np.zeros(_CELLS_PER_BUCKET, np.int64)
        np.add.at(
            counts,
            records["cell"].astype(np.int64) % _CELLS_PER_BUCKET,
            records["count"].astype(np.int64),
        )
        return pa.table({"bucket": [bucket], "counts": [counts.tobytes()]})

    totals = np.zeros((num_bins // _CELLS_PER_BUCKET + 1, _CELLS_PER_BUCKET), np.int64)
    for bucket, counts in shuffle_records(
        df, compute_partial_counts, merge_counts, "bucket long, counts binary"
    ).collect():
        totals[bucket] = np.frombuffer(counts, np.int64)
    return totals.ravel()[:num_bins]
