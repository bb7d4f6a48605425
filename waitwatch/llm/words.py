"""Whitespace tokenization, as a column expression and as byte ranges for processing inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    btrim,
    coalesce,
    lit,
    regexp_replace,
    split,
    substring,
)

from waitwatch.llm.arrays import (
    hash_combine,
    from_binary,
    lengths_to_offsets,
    slices_by_weight,
    concat_ranges,
    mix64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Intermediate arrays are about 20x the size of the text, so tasks process text in chunks of this size.
CHUNK_BYTES = 1 << 20
# Fixed cost added to each row's size, so that chunks of very short texts are bounded too.
ROW_OVERHEAD_BYTES = 128
# Spark's default batch sizes suit short rows. With full documents, each batch allocates tens of megabytes.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES * 7 // 8),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

_MAX_SEED_ATTEMPTS = 8
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_words(text: Column) -> Column:
    """Split text into an array of words. Splitting on one character is several times faster than matching words."""
    normalized = regexp_replace(coalesce(text, lit("")), r"[\x09-\x0D]", " ")
    return array_remove(split(normalized, " "), "")


def has_word(text: Column) -> Column:
    """Check whether the text contains a word.

    Trimming copies the whole text, so it only runs when the first character is inconclusive.
    """
    return (substring(text, 1, 1) > " ") | (btrim(text, lit(WHITE_SPACE)) != "")


def _chunk_texts(texts: pa.Array, limit: int) -> Iterator[slice]:
    return slices_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES, limit
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``limit`` bytes of ``column``, or a single oversized value."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in _chunk_texts(batch[column], limit)
    )


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_cols: Column,
    limit: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to size-limited chunks of ``text`` and ``extra_cols``, as an Arrow UDF of ``return_type``."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = _chunk_texts(columns[0], limit)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return arrow_udf(apply_in_chunks, return_type)(text.cast("string"), *extra_cols)


def retry_on_collision(search: Callable[[int], DataFrame | None]) -> DataFrame:
    """Call ``search`` with successive ``WordBatch.hashes`` seeds and return the first result that is not None."""
    for seed in range(_MAX_SEED_ATTEMPTS):
        if (result := search(seed)) is not None:
            return result
    raise RuntimeError(
        f"hashes misled the search under {_MAX_SEED_ATTEMPTS} seeds; does the input change between reads?"
    )


def _is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


@dataclass(frozen=True)
class WordBatch:
    """Word offsets for a batch of texts. ``data`` has one space before each text and eight spaces of end padding."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        prefixed = pc.binary_join_element_wise(
            b"", texts.cast(pa.binary()), b" ", null_handling="replace"
        )
        data, lengths = from_binary(prefixed)
        data = np.concatenate([data, np.full(8, ord(" "), np.uint8)])
        is_space = _is_whitespace(data)
        transitions = np.flatnonzero(is_space[1:] != is_space[:-1])
        starts = transitions[0::2] + 1
        ends = transitions[1::2] + 1
        text_bounds = lengths_to_offsets(lengths)
        return cls(
            data,
            text_bounds,
            starts,
            ends,
            np.diff(np.searchsorted(starts, text_bounds)),
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks. Change ``seed`` to resolve collisions."""
        lengths = self.ends - self.starts
        block_positions = np.arange(lengths.max(initial=0) // 8 + 1)
        keys = hash_combine(np.full_like(block_positions, seed + 1), block_positions)
        hashes = mix64(keys[0] ^ self._eight_bytes(self.starts, lengths))
        long_words = np.flatnonzero(lengths > 8)
        num_tail_blocks = (lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, num_tail_blocks)
        block_idx = concat_ranges(1, num_tail_blocks)
        tail_blocks = self._eight_bytes(
            self.starts[word_idx] + 8 * block_idx, lengths[word_idx] - 8 * block_idx
        )
        np.add.at(hashes, word_idx, mix64(keys[block_idx] ^ tail_blocks))
        return hash_combine(lengths.view(np.uint64), hashes)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the line count of each text and the word count of each line, splitting on line feeds."""
        is_break = self.data == ord("\n")
        is_break[self.text_bounds] = True
        line_bounds = np.flatnonzero(is_break)
        return np.diff(np.searchsorted(line_bounds, self.text_bounds)), np.diff(
            np.searchsorted(self.starts, line_bounds)
        )

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words concatenated, each followed by one space, and their start offsets plus the end offset."""
        data = self.data.copy()
        keep_mask = ~_is_whitespace(self.data)
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        return data[keep_mask].tobytes(), lengths_to_offsets(
            self.ends - self.starts + 1
        )

    def _eight_bytes(self, starts: np.ndarray, valid_bytes: np.ndarray) -> np.ndarray:
        """Read a little-endian uint64 at each offset in ``starts``, zeroing all but the first ``valid_bytes`` bytes."""
        sliding_windows = np.ndarray(len(self.data) - 7, "V8", self.data, strides=1)
        return sliding_windows[starts].view("<u8") & _LOW_BYTE_MASKS.take(
            valid_bytes, mode="clip"
        )
