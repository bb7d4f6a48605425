"""Per-document token counts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waitwatch.llm.bpe import BATCH_BYTES, Encoder
from waitwatch.llm.exchange import PortableBroadcast
from waitwatch.llm.words import apply_text_udf


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, excluding BOS and EOS tokens.

    Each task stores a batch's distinct pre-tokens in one ragged array, applies the lowest-ranked BPE merge to all of
    them in a vectorized step until no merges remain, and counts the resulting symbols. There is no shuffle, and only
    the vocabulary is broadcast.

    Null and empty texts have 0 tokens. Duplicate rows are counted independently. Other columns are preserved, and an
    existing ``n_tokens`` column is overwritten. A very long text is processed in its own batch without truncation; a
    single unbroken word costs one linear pass per merge rank applied to it. Empty input returns no rows.
    """
    encoder = PortableBroadcast(docs.sparkSession, Encoder(tokenizer_file))

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(encoder.value.count(texts))

    return docs.withColumn(
        "n_tokens", apply_text_udf(count_batch, "long", col("text"), limit=BATCH_BYTES)
    )
