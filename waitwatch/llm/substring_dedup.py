"""Remove long passages that also occur in an earlier document.

Repeats correspond to the deep nodes of a suffix tree (see ``suffix_trees``). Most suffixes become unique well before
that depth, so they are first filtered out by winnowing (Schleimer et al., 2003): a window's signature is the minimum
fingerprint of the short spans it contains. Equal windows have equal signatures, so a window whose signature occurs
in no other document cannot be a repeat. Adjacent windows usually share a signature, which keeps this filter cheap.

The tree is built on word hashes, so every repeat it reports is verified against the original text. A failed check
indicates a hash collision and restarts the search with a new seed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, struct, when

from waitwatch.llm.arrays import (
    interval_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
    segment_sums,
    to_binary,
    to_list_array,
)
from waitwatch.llm.corpus import (
    join_on_doc_key,
    with_compact_key,
    unpack_documents,
    pick,
)
from waitwatch.llm.exchange import Batches
from waitwatch.llm.suffix_trees import (
    SUFFIXES_PER_GROUP,
    PASSAGE_SCHEMA,
    find_repeated_windows,
    compute_span_fingerprints,
)
from waitwatch.llm.words import (
    WordBatch,
    split_batches_by_size,
    apply_text_udf,
    retry_on_collision,
)
from waitwatch.operators.joins import hint_hash_join_if_small, lookup_join
from waitwatch.storage import Stager, interim_tables, stage

WINDOW_WORDS = 50
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while shift := min(current_width, width - current_width):
        values = np.minimum(values[:-shift], values[shift:])
        current_width = current_width + shift
    return values


def _compute_signature_runs(
    batches: Batches, window: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield each run of consecutive windows with the same ``signature`` as a word range from ``start`` to ``end``."""
    span_length = (window + 3) // 4
    for batch in split_batches_by_size(batches, "text"):
        words = WordBatch.of(batch["text"])
        window_counts = np.maximum(words.counts - window + 1, 0)
        doc_idx, window_starts = segment_ids(window_counts), concat_ranges(
            0, window_counts
        )
        min_fingerprints = _sliding_minimum(
            compute_span_fingerprints(words.hashes(seed), span_length)[span_length],
            window - span_length + 1,
        )
        signatures = min_fingerprints[
            lengths_to_offsets(words.counts)[doc_idx] + window_starts
        ].view(np.int64)
        run_starts, run_lengths = run_starts_and_lengths(
            run_start_mask(signatures) | (window_starts == 0)
        )
        keys = {
            name: batch[name].take(doc_idx[run_starts]) for name in ("doc_id", "tag")
        }
        bounds = {
            "start": window_starts[run_starts],
            "end": window_starts[run_starts] + run_lengths + window - 1,
        }
        yield pa.record_batch({"signature": signatures[run_starts], **keys, **bounds})


def _merged(
    words: WordBatch, span_lists: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping spans within each document, given one span per element of ``span_lists``.

    Returns each merged span's document index, starting word index within the batch, and length.
    """
    offsets = lengths_to_offsets(words.counts)
    doc_offsets = np.repeat(
        offsets[:-1], span_lists.value_lengths().fill_null(0).to_numpy()
    )
    is_covered = interval_mask(starts + doc_offsets, ends + doc_offsets, offsets[-1])
    is_run_start = run_start_mask(is_covered)
    is_run_start[offsets[:-1][words.counts > 0]] = True
    run_starts, run_lengths = run_starts_and_lengths(is_run_start)
    run_starts, run_lengths = (
        run_starts[is_covered[run_starts]],
        run_lengths[is_covered[run_starts]],
    )
    return np.searchsorted(offsets, run_starts, "right") - 1, run_starts, run_lengths


def _passages(batches: Batches, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        words, spans = WordBatch.of(batch["text"]), batch["spans"].flatten()
        doc_idx, span_starts, span_lengths = _merged(
            words, batch["spans"], *(bound.to_numpy() for bound in spans.flatten())
        )
        keys = {name: batch[name].take(doc_idx) for name in ("doc_id", "tag")}
        hashes = to_binary(
            words.hashes(seed)[concat_ranges(span_starts, span_lengths)], span_lengths
        )
        yield pa.record_batch(
            {
                **keys,
                "start": span_starts - lengths_to_offsets(words.counts)[doc_idx],
                "words": hashes,
            }
        )


def _find_candidate_docs(
    rows: DataFrame, window: int, seed: int, materialize: Stager
) -> DataFrame:
    """Return documents that share a window signature with another document, with ``spans`` covering those windows."""
    with interim_tables(rows.sparkSession) as materialize_temp:
        compute_signatures = partial(_compute_signature_runs, window=window, seed=seed)
        schema = "signature long, doc_id long, tag int, start long, end long"
        signatures_df = materialize_temp(
            rows.select("doc_key.*", "text").mapInArrow(compute_signatures, schema)
        )
        shared_signatures_df = (
            signatures_df.groupBy("signature")
            .agg((F.min("doc_id") < F.max("doc_id")).alias("shared"))
            .filter("shared")
        )
        candidate_runs_df = lookup_join(
            signatures_df,
            hint_hash_join_if_small(materialize_temp(shared_signatures_df)),
            ["signature"],
        )
        grouped_by_doc = candidate_runs_df.groupBy("doc_id", "tag")
        spans_df = materialize_temp(
            grouped_by_doc.agg(collect_set(struct("start", "end")).alias("spans"))
        )
        return materialize(
            pick(rows, spans_df.select(_doc_key(), "spans")).select(
                "doc_key.*", "text", "spans"
            )
        )


def _doc_key() -> Column:
    return struct("doc_id", "tag").alias("doc_key")


def _hash_windows(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the SHA-256 of the actual words in each repeat (``windows``) and each first occurrence (``originals``)."""
    for batch in split_batches_by_size(batches, "text"):
        words = WordBatch.of(batch["text"])
        normalized, offsets = words.single_spaced()
        for name in ("windows", "originals"):
            doc_idx = segment_ids(batch[name].value_lengths().to_numpy())
            window_starts = (
                lengths_to_offsets(words.counts)[doc_idx]
                + batch[name].flatten().to_numpy()
            )
            byte_ranges = zip(
                offsets[window_starts].tolist(),
                offsets[window_starts + window].tolist(),
            )
            digests = pa.array(
                [
                    hashlib.sha256(normalized[start:end]).digest()
                    for start, end in byte_ranges
                ],
                pa.binary(),
            )
            is_repeat = np.full(len(doc_idx), name == "windows")
            yield pa.record_batch(
                {
                    "words": digests,
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "is_repeat": is_repeat,
                }
            )


def _search_with_seed(
    rows: DataFrame, window: int, group_suffixes: int, seed: int
) -> DataFrame | None:
    """Return each ``doc_key`` with its repeated ``windows``, or None if a hash collision caused a false positive."""
    with interim_tables(rows.sparkSession) as materialize:
        candidates_df = _find_candidate_docs(rows, window, seed, materialize)
        passages_df = materialize(
            candidates_df.mapInArrow(partial(_passages, seed=seed), PASSAGE_SCHEMA)
        )
        start = col("start")
        is_repeat = col("is_repeat")
        start_exprs = {
            "windows": when(is_repeat, start),
            "originals": when(~is_repeat, start),
        }
        grouped_by_doc = materialize(
            find_repeated_windows(passages_df, window, group_suffixes)
        ).groupBy("doc_id", "tag")
        repeats_df = stage(
            grouped_by_doc.agg(
                *(collect_list(expr).alias(name) for name, expr in start_exprs.items())
            )
        )

        schema = "words binary, doc_id long, is_repeat boolean"
        joined_df = candidates_df.drop("spans").join(repeats_df, ["doc_id", "tag"])
        digests_df = joined_df.mapInArrow(partial(_hash_windows, window=window), schema)
        is_false_positive = F.min("doc_id") == F.min(when(is_repeat, col("doc_id")))
        if materialize(
            digests_df.groupBy("words")
            .agg(is_false_positive.alias("is_false"))
            .filter("is_false")
        ).isEmpty():
            return repeats_df.select(_doc_key(), "windows")
    return None


def _remove_windows(texts: pa.Array, windows: pa.Array, window: int) -> pa.Array:
    """Remove the words covered by ``windows`` from each text, along with their trailing whitespace."""
    words = WordBatch.of(texts)
    starts = windows.flatten().to_numpy()
    doc_idx, span_starts, span_lengths = _merged(
        words, windows, starts, starts + window
    )
    byte_starts = words.starts[span_starts]
    next_word_starts = np.append(words.starts, len(words.data))[
        span_starts + span_lengths
    ]
    byte_counts = (
        np.minimum(next_word_starts, words.text_bounds[doc_idx + 1]) - byte_starts
    )
    keep_mask = np.ones(words.text_bounds[-1], bool)
    keep_mask[words.text_bounds[:-1]] = keep_mask[
        concat_ranges(byte_starts, byte_counts)
    ] = False

    span_counts = np.bincount(doc_idx, minlength=len(texts))
    remaining_texts = to_binary(
        words.data[: len(keep_mask)][keep_mask],
        np.diff(words.text_bounds) - 1 - segment_sums(byte_counts, span_counts),
    )
    starts = span_starts - lengths_to_offsets(words.counts)[doc_idx]
    spans = pa.StructArray.from_arrays(
        [starts, starts + span_lengths], ["start", "end"]
    )
    columns = {
        "text": pc.if_else(texts.is_null(), None, remaining_texts.view(pa.string())),
        "n_words": words.counts,
        "n_removed": segment_sums(span_lengths, span_counts),
        "removed_spans": to_list_array(spans, span_counts),
    }
    return pa.record_batch(columns).to_struct_array()


def dedup_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    group_suffixes: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Remove repeated passages from ``text`` and add ``n_words`` (before removal), ``n_removed`` and ``removed_spans``.

    A word is removed if it is part of ``window`` consecutive words that also occur in a document with a smaller id,
    ignoring whitespace differences. Windows are matched against the original input, and repeats within a document
    are ignored. Spans are zero-based word ranges with an exclusive end. The remaining text keeps its formatting.

    A null text stays null, and a fully duplicated text is kept with no words. Rows with a null id are neither
    modified nor matched against. Rows with the same id are not matched against each other, and duplicate rows get
    the same result. Very long texts are searched in full, and an empty input returns no rows. Other columns are
    preserved, except that any with the same name as one of the three new columns are overwritten.
    """
    if window < 1:
        raise ValueError("a window must have at least one word")
    keyed_df = with_compact_key(docs)
    texts_df = keyed_df.selectExpr("doc_key", "string(doc.text) AS text").filter(
        col("doc_key.doc_id").isNotNull()
    )
    repeats_df = retry_on_collision(
        partial(_search_with_seed, texts_df, window, group_suffixes)
    )

    result_col = apply_text_udf(
        partial(_remove_windows, window=window),
        _RESULT_SCHEMA,
        col("doc.text"),
        col("windows"),
    )
    result_df = join_on_doc_key(keyed_df, repeats_df).withColumn("cut", result_col)
    return unpack_documents(
        result_df,
        {name: col("cut")[name] for name in result_df.schema["cut"].dataType.names},
    )
