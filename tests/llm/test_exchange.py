"""Test that records of different widths are shuffled to their buckets intact, regardless of buffer size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from waitwatch.llm.exchange import SHUFFLE_BUFFER_BYTES, shuffle_records


@pytest.mark.parametrize("gathered_bytes", [1, 300, SHUFFLE_BUFFER_BYTES])
def test_shuffle_routes_each_record_to_its_bucket_exactly_once(spark, gathered_bytes):
    dtypes = ["<u2", "<u8"]

    def map_fn(batches):
        for ids in (
            chunk
            for batch in batches
            for chunk in np.array_split(batch["id"].to_numpy(), 400)
        ):
            for parity, dtype in enumerate(dtypes):
                records = ids[ids % 2 == parity]
                yield records.astype(dtype), records % 6

    def reduce_fn(bucket, payload):
        return pa.table(
            {
                "bucket": [bucket],
                "numbers": [sorted(payload.view(dtypes[bucket % 2]).tolist())],
            }
        )

    input_df = spark.range(1000, numPartitions=2)
    result_df = shuffle_records(
        input_df, map_fn, reduce_fn, "bucket long, numbers array<long>", gathered_bytes
    )
    assert dict(result_df.collect()) == {
        bucket: list(range(bucket, 1000, 6)) for bucket in range(6)
    }
