"""Pack documents into training sequences of several context sizes, grouped into load-balanced steps.

This follows hierarchical balance packing (Yao et al., 2025): short texts are trained in short windows, where
attention is cheap, unless they are needed to fill a long one.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring

from waitwatch.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    mix64,
    segment_sums,
    to_binary,
    to_list_array,
)
from waitwatch.llm.bpe import BATCH_BYTES, Encoder
from waitwatch.llm.exchange import Batches, PortableBroadcast
from waitwatch.llm.words import split_batches_by_size

SEQUENCE_SCHEMA = """
    sequence_id long, step_id long, rank long, context long, n_tokens long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""
# Sequence and step ids use this many low bits for a per-partition counter; the high bits hold the partition id.
_COUNTER_BITS = 36


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: ascending context sizes (``tiers``), the end-of-document token id, and ``ranks`` per step.

    A window of the largest tier may leave up to ``slack`` tokens unused to avoid splitting a text. Smaller windows are
    always filled completely.
    """

    tiers: tuple[int, ...] = (256, 512, 1024)
    end_id: int = 0
    ranks: int = 8
    slack: int = 4

    def __post_init__(self) -> None:
        if (
            not self.tiers
            or list(self.tiers) != sorted(set(self.tiers))
            or self.tiers[0] < 1
            or self.ranks < 1
        ):
            raise ValueError(
                "tiers must be positive and ascending, and there must be a rank"
            )


class DocumentChunk(NamedTuple):
    """A contiguous token range of the document at index ``document`` in the pool. Chunks sort by length."""

    length: int
    document: int
    start: int


def fill_windows(
    doc_tokens: list[int], config: PackingConfig
) -> list[list[DocumentChunk]]:
    """Pack documents with the given token counts into windows. At most one window is left underfilled.

    Each document fills as many max-size windows as it can, and its remainder is queued in the smallest tier that fits
    it. Tiers are packed largest first. A window takes the longest chunks that fit from its own tier, and then from
    each smaller one. If a gap remains, the shortest chunk is split to fill it and its remainder is requeued.
    """
    tiers = config.tiers
    max_context = config.tiers[-1]
    queues: list[list[DocumentChunk]] = [[] for _ in tiers]
    windows = []

    def enqueue(chunk: DocumentChunk) -> None:
        insort(queues[bisect_left(tiers, chunk.length)], chunk)

    for doc_index, length in enumerate(doc_tokens):
        remainder = length % max_context
        windows += (
            [DocumentChunk(max_context, doc_index, start)]
            for start in range(0, length - remainder, max_context)
        )
        if remainder:
            enqueue(DocumentChunk(remainder, doc_index, length - remainder))

    for tier, context in reversed(list(enumerate(tiers))):
        while queues[tier]:
            window, gap = [], context
            for queue in reversed(queues[: tier + 1]):
                while num_fitting := bisect_right(queue, (gap + 1,)):
                    window.append(queue.pop(num_fitting - 1))
                    gap -= window[-1].length
            if gap > (config.slack if context == max_context else 0) and any(queues):
                length, doc_index, start = next(filter(None, queues)).pop(0)
                window.append(DocumentChunk(gap, doc_index, start))
                enqueue(DocumentChunk(length - gap, doc_index, start + gap))
            windows.append(window)
    return windows


def balance_steps(
    contexts: np.ndarray, costs: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each window to a training step and a rank.

    A step contains windows of one context size, up to the largest context size in tokens per rank. Its windows have
    similar attention cost and are assigned to ranks in snake order, to avoid stragglers.
    """
    steps = np.zeros_like(contexts)
    ranks = np.zeros_like(contexts)
    step_offset = 0
    for context in config.tiers:
        indices = np.flatnonzero(contexts == context)
        # Break cost ties by hash; otherwise a step would contain consecutive windows of one long document.
        indices = indices[np.lexsort((mix64(indices), -costs[indices]))]
        windows_per_step = config.ranks * (config.tiers[-1] // context)
        step, position = np.divmod(np.arange(len(indices)), windows_per_step)
        round_index, rank = np.divmod(position, config.ranks)
        steps[indices], ranks[indices] = step_offset + step, np.where(
            round_index % 2, config.ranks - 1 - rank, rank
        )
        step_offset += -(-len(indices) // windows_per_step)
    return steps, ranks


def _pack_pool(
    pool: pa.RecordBatch, encoder: Encoder, config: PackingConfig, first_id: int
) -> pa.RecordBatch:
    token_ids, text_tokens = encoder.encode(pool["text"])
    token_ids = np.insert(token_ids, lengths_to_offsets(text_tokens)[1:], config.end_id)
    doc_tokens = text_tokens + 1
    windows = fill_windows(doc_tokens.tolist(), config)
    chunk_counts = np.array([len(window) for window in windows])
    lengths, doc_indices, starts = np.array(
        [chunk for window in windows for chunk in window]
    ).T

    window_tokens = segment_sums(lengths, chunk_counts)
    contexts = np.where(
        np.isin(window_tokens, config.tiers), window_tokens, config.tiers[-1]
    )
    steps, ranks = balance_steps(
        contexts, segment_sums(lengths**2, chunk_counts), config
    )
    offsets = lengths_to_offsets(lengths)[:-1] - np.repeat(
        lengths_to_offsets(window_tokens)[:-1], chunk_counts
    )
    chunks = pa.StructArray.from_arrays(
        [
            pool["doc_id"].take(doc_indices),
            starts,
            lengths,
            doc_tokens[doc_indices],
            offsets,
        ],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    packed_ids = token_ids[
        concat_ranges(lengths_to_offsets(doc_tokens)[doc_indices] + starts, lengths)
    ]
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(windows)),
            "step_id": first_id + steps,
            "rank": ranks,
            "context": contexts,
            "n_tokens": window_tokens,
            "ids": to_binary(packed_ids.astype("<u4"), window_tokens),
            "pieces": to_list_array(chunks, chunk_counts),
        }
    )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize every ``text``, append the end token, and return one row per sequence (see ``SEQUENCE_SCHEMA``).

    ``ids`` holds the ``n_tokens`` token ids as little-endian unsigned 32-bit integers, which a data loader pads to
    ``context``. ``pieces`` gives each chunk's document, token range and offset; every token is in exactly one chunk.

    There is no shuffle: each task packs its documents in pools of a few megabytes. Per pool, one window and
    one step per tier may be incomplete. The result therefore depends on the order and partitioning of ``docs``, so
    shuffle and write them first if they should be mixed.

    A null or empty text yields only the end token. Every row is packed as a separate document, including duplicates
    and rows with a null id. A very long text is split across as many sequences as needed. Ties between documents of
    equal length are broken by row order. Empty input gives empty output. Other columns are ignored.
    """
    encoder = PortableBroadcast(docs.sparkSession, Encoder(tokenizer_file))

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for pool in split_batches_by_size(batches, "text", BATCH_BYTES):
            first_id = pool["partition"][0].as_py() << _COUNTER_BITS | num_sequences
            sequences = _pack_pool(pool, encoder.value, config, first_id)
            num_sequences += len(sequences)
            yield sequences

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(text) AS text",
        "spark_partition_id() AS partition",
    )
    return texts.mapInArrow(pack_partition, SEQUENCE_SCHEMA)


def explode_chunks(sequences: DataFrame) -> DataFrame:
    """Explode packed ``sequences`` into one row per chunk, with ``ids`` sliced to that chunk's tokens."""
    chunk_token_ids = substring(
        "ids", (4 * col("offset") + 1).cast("int"), (4 * col("length")).cast("int")
    )
    chunks = sequences.select(
        inline("pieces"), "sequence_id", "context", "step_id", "rank", "ids"
    )
    return chunks.withColumn("ids", chunk_token_ids)
