"""Exact set-similarity self-join that finds lines with a Jaccard similarity of at least ``t`` to an earlier line.

Candidates are pruned with the PPJoin filters (Xiao et al., 2008). Each line's tokens are sorted rarest first:

- *prefix*: similar lines share one of the first ``n - ceil(t * n) + 1`` tokens of each, so only those are indexed;
- *length*: the shorter line has at least ``t`` times as many distinct tokens as the longer one;
- *position*: from the matching token onward, both lines must have enough tokens left to reach the required overlap.

Each posting also carries a parity bitmap of its line (Sandes et al., 2017). The Hamming distance between two bitmaps
is a lower bound on the number of differing tokens. Pairs that pass all four filters are verified on the actual words.

Lines with the same size, bitmap and fingerprint are treated as exact duplicates and collapsed into the earliest one.
They are verified in a chain starting from that line, one pair per line. A failed check indicates a hash collision
and restarts the search with a new seed, so a line is never removed based on its hash alone.

A line needs only one verified match, which avoids comparing all pairs in a cluster of near duplicates. Each line
first tries only its best candidates. If they fail and others remain, it is retried in another pass with a higher
candidate limit, until it matches or runs out of candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    get,
    inline,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from waitwatch.functions.binding import let
from waitwatch.llm.arrays import (
    HASH_MULTIPLIER,
    hash_combine,
    interval_mask,
    lengths_to_offsets,
    segment_ids,
    slices_by_weight,
    concat_ranges,
    run_start_mask,
    run_starts_and_lengths,
)
from waitwatch.llm.exchange import Batches, shuffle_records, histogram
from waitwatch.llm.words import WordBatch, split_batches_by_size, retry_on_collision
from waitwatch.operators.joins import hint_hash_join_if_small, lookup_join
from waitwatch.operators.keyed import union_by_name
from waitwatch.storage import Stager

# Identifies a line. Lines are ordered lexicographically by these fields.
LINE_KEY_SCHEMA = "struct<doc_id: bigint, tag: int, line_no: int>"
_LINE_KEY_FIELDS = [("doc_id", "<i8"), ("tag", "<i4"), ("line_no", "<i4")]

# Pack a token's line index within its chunk, frequency level and hash into one key, so one sort orders by all three.
_LINE_BITS = 14
_LEVEL_BITS = 6
_TOKEN_BITS = 64 - _LINE_BITS - _LEVEL_BITS

# Maximum distinct tokens per line in each size class. Longer lines need wider bitmaps: class c uses 64 * 2**c bits.
_SIZE_CLASS_LIMITS = 88 << np.arange(5)
_NUM_SIZE_CLASSES = len(_SIZE_CLASS_LIMITS) + 1

_PROBES, _INDEXED = 1, 2
# Oversampling factor: a probe stops scanning at this multiple of its candidate limit, then selects the best matches.
_CHOICE = 16
_FIRST_STRIDE, _LONGEST_STRIDE = 32, 256
_PAIRS_PER_BATCH = 1 << 17
_CANDIDATE_LIMIT_GROWTH = 64
_MAX_SEEN_ROWS = 200_000


@dataclass(frozen=True)
class SetJoinConfig:
    """Partitioning settings for the join. They do not affect the result.

    Words are counted in ``2**count_bits`` hash bins, which bounds the broadcast size for any vocabulary. Each task
    holds about ``bucket_postings`` postings, and a word's posting list is split into shards of ``list_postings``.
    """

    count_bits: int = 20
    bucket_postings: int = 400_000
    list_postings: int = 100_000


def _posting_dtype(size_class: int, threshold: Fraction) -> np.dtype:
    max_size = (
        int(_SIZE_CLASS_LIMITS[size_class]) // threshold
        if size_class < _NUM_SIZE_CLASSES - 1
        else (1 << 31) - 1
    )
    count_dtype = np.min_scalar_type(max_size)
    scalar_fields = [
        ("list", "<u4"),
        ("size", count_dtype),
        ("left", count_dtype),
        ("role", "u1"),
        ("fingerprint", "<u8"),
    ]
    return np.dtype(
        [*scalar_fields, ("bitmap", "<u8", (1 << size_class,)), *_LINE_KEY_FIELDS]
    )


def _to_line_keys(postings: np.ndarray) -> pa.Array:
    names = [name for name, _ in _LINE_KEY_FIELDS]
    return pa.StructArray.from_arrays([postings[name].copy() for name in names], names)


def _is_earlier(
    postings: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    is_earlier = np.zeros(len(left_idx), bool)
    for name, _ in reversed(_LINE_KEY_FIELDS):
        left = postings[name][left_idx]
        right = postings[name][right_idx]
        is_earlier = (left < right) | ((left == right) & is_earlier)
    return is_earlier


def _ceil_fraction(ratio: Fraction, sizes: np.ndarray) -> np.ndarray:
    """Compute ``ceil(ratio * sizes)`` in integer arithmetic to avoid rounding errors."""
    return -(-sizes * ratio.numerator // ratio.denominator)


def _drop_recent_duplicates(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Drop rows whose line key this task has seen recently, so heavily duplicated rows do not skew a posting list."""
    seen: set[tuple] = set()
    for batch in batches:
        is_new = []
        for line_key in zip(
            *(field.to_numpy().tolist() for field in batch["place"].flatten())
        ):
            is_new.append(line_key not in seen)
            seen.add(line_key)
        yield batch if all(is_new) else batch.filter(is_new)
        if len(seen) > _MAX_SEEN_ROWS:
            seen.clear()


def _tokenize_lines(
    batches: Batches, seed: int
) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]]:
    """Yield the non-blank lines in chunks of (line fields, word hashes, word count per line)."""
    for batch in split_batches_by_size(_drop_recent_duplicates(batches), "text"):
        words = WordBatch.of(batch["text"])
        hashes, (lines_per_text, word_counts) = words.hashes(seed), words.lines()
        non_blank_idx = np.flatnonzero(word_counts)
        row_idx, word_counts = (
            segment_ids(lines_per_text)[non_blank_idx],
            word_counts[non_blank_idx],
        )
        fields = {
            name: batch["place"].field(name).to_numpy()[row_idx]
            for name, _ in _LINE_KEY_FIELDS
        }
        fields["line_no"] += concat_ranges(0, lines_per_text)[non_blank_idx]
        fields["searching"] = batch["searching"].to_numpy(zero_copy_only=False)[row_idx]
        offsets = lengths_to_offsets(word_counts)
        fields["fingerprint"] = np.add.reduceat(hashes, offsets[:-1])
        for chunk in slices_by_weight(np.ones_like(word_counts), 1 << _LINE_BITS):
            chunk_hashes = hashes[offsets[chunk.start] : offsets[chunk.stop]]
            yield {
                name: column[chunk] for name, column in fields.items()
            }, chunk_hashes, word_counts[chunk]


def _collapse_duplicates(
    postings: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate each posting list, keeping the earliest line. Return (remaining postings, duplicates, predecessors).

    Duplicates are chained from the earliest line and paired with their predecessor, so no line becomes a hot key.
    """
    index_bits = len(postings).bit_length()
    group_hashes = (
        (postings["fingerprint"] + postings["list"] * HASH_MULTIPLIER)
        >> index_bits
        << index_bits
    )
    sorted_keys = np.sort(group_hashes | np.arange(len(postings), dtype=np.uint64))
    starts, lengths = run_starts_and_lengths(run_start_mask(sorted_keys >> index_bits))
    starts = starts[lengths > 1]
    lengths = lengths[lengths > 1]
    member_idx = (
        sorted_keys[concat_ranges(starts, lengths)] & ((1 << index_bits) - 1)
    ).view(np.int64)
    members = postings.take(member_idx)
    group_ids = segment_ids(lengths)
    starts = lengths_to_offsets(lengths)[:-1]

    is_earliest = np.ones(len(members), bool)
    for name, dtype in _LINE_KEY_FIELDS:
        values = np.where(is_earliest, members[name], np.iinfo(dtype).max)
        is_earliest &= values == np.minimum.reduceat(values, starts)[group_ids]
    positions = np.arange(len(members))
    canonical_idx = np.minimum.reduceat(
        np.where(is_earliest, positions, len(members)), starts
    )[group_ids]
    canonical = members.take(canonical_idx)
    is_redundant = (canonical_idx != positions) & (
        members["bitmap"] == canonical["bitmap"]
    ).all(axis=1)
    is_redundant &= ~is_earliest | (members["role"] == canonical["role"])
    for name in ("fingerprint", "list", "size", "left"):
        is_redundant &= members[name] == canonical[name]

    keep_mask = np.ones(len(postings), bool)
    keep_mask[member_idx[is_redundant]] = False
    duplicate_idx = np.flatnonzero(
        is_redundant & ~is_earliest & (members["left"] == members["size"])
    )
    predecessor_idx = np.where(
        run_start_mask(group_ids[duplicate_idx]),
        canonical_idx[duplicate_idx],
        np.roll(duplicate_idx, 1),
    )
    return (
        postings.compress(keep_mask),
        members.take(duplicate_idx),
        members.take(predecessor_idx),
    )


class _PostingBucket:
    """The posting lists of one bucket, each sorted by line size so that the length filter is a range scan."""

    def __init__(self, postings: np.ndarray, threshold: Fraction):
        keys = postings["list"].astype(np.int64) << 31 | postings["size"]
        order = np.argsort(keys)
        keys = keys[order]
        self.postings = postings.take(order)
        self._sizes, self._left = (
            self.postings[name].astype(np.int64) for name in ("size", "left")
        )
        self._bitmaps = np.ascontiguousarray(self.postings["bitmap"].T)
        self._overlap_share = threshold / (1 + threshold)

        roles = self.postings["role"]
        self.index = np.flatnonzero(roles & _INDEXED)
        min_sizes = _ceil_fraction(threshold, self._sizes)
        # The later the first shared token occurs in a line, the shorter a candidate must be to reach the threshold.
        max_sizes = (
            self._left
            * self._overlap_share.denominator
            // self._overlap_share.numerator
            - self._sizes
        )
        list_keys = keys - self._sizes
        index_keys = keys[self.index]
        self.cursors = np.searchsorted(index_keys, list_keys + min_sizes)
        self.ends = np.searchsorted(
            index_keys, list_keys + np.minimum(max_sizes, (1 << 31) - 1), "right"
        )
        has_self_match = (roles & _INDEXED > 0) & (max_sizes >= self._sizes)
        self.probes = np.flatnonzero(
            (roles & _PROBES > 0) & (self.ends - self.cursors > has_self_match)
        )

    def scan(self, probes: np.ndarray, target_count: int) -> np.ndarray:
        """Advance each probe until it has ``target_count`` candidates or its range is exhausted.

        Returns the candidates as three rows: probe index, earlier posting index, and bitmap Hamming distance.
        """
        results = []
        counts = np.zeros(len(probes), np.int64)
        stride = _FIRST_STRIDE
        while len(probes):
            steps = np.minimum(self.ends[probes] - self.cursors[probes], stride)
            for chunk in slices_by_weight(steps, _PAIRS_PER_BATCH):
                candidates = self.index[
                    concat_ranges(self.cursors[probes[chunk]], steps[chunk])
                ]
                results.append(
                    self._filtered(np.repeat(probes[chunk], steps[chunk]), candidates)
                )
                counts += np.bincount(
                    np.searchsorted(probes, results[-1][0]), minlength=len(probes)
                )
            self.cursors[probes] += steps
            is_active = (self.cursors[probes] < self.ends[probes]) & (
                counts < target_count
            )
            probes = probes[is_active]
            counts = counts[is_active]
            stride = min(2 * stride, _LONGEST_STRIDE)
        return np.concatenate(results, axis=1)

    def _filtered(self, probes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        distances = np.zeros(len(probes), np.int64)
        for bits in self._bitmaps:
            distances += np.bitwise_count(bits[probes] ^ bits[candidates])
        total_sizes = self._sizes[probes] + self._sizes[candidates]
        min_overlap = _ceil_fraction(self._overlap_share, total_sizes)
        bitmap_matches = np.flatnonzero(
            (total_sizes - distances >= 2 * min_overlap) & (probes != candidates)
        )
        probes = probes[bitmap_matches]
        candidates = candidates[bitmap_matches]
        passes_position_filter = (
            np.minimum(self._left[probes], self._left[candidates])
            >= min_overlap[bitmap_matches]
        )
        keep_mask = passes_position_filter & _is_earlier(
            self.postings, candidates, probes
        )
        return np.stack([probes, candidates, distances[bitmap_matches]])[:, keep_mask]


@dataclass(frozen=True)
class _CandidatePass:
    """One candidate generation pass, in which each posting emits at most ``allowance`` candidates.

    In the first pass, a line probes only its own shard of a sharded posting list. This resolves almost every line
    of a large cluster; the remaining lines probe all shards in later passes.
    """

    threshold: Fraction
    count_bits: int
    word_table: Broadcast
    buckets: int
    allowance: int
    seed: int

    @classmethod
    def over(
        cls,
        texts_df: DataFrame,
        threshold: Fraction,
        layout: SetJoinConfig,
        candidate_limit: int,
        seed: int,
    ) -> _CandidatePass:
        """Create a pass with token order, sharding and bucket count based on the word frequencies in ``texts_df``."""
        word_counts, num_lines = _count_words(texts_df, layout.count_bits, seed)
        frequency_table = texts_df.sparkSession.sparkContext.broadcast(
            _build_frequency_table(word_counts, layout.list_postings)
        )
        num_buckets = math.ceil(
            ((1 - threshold) * int(word_counts.sum()) + num_lines)
            / layout.bucket_postings
        )
        return cls(
            threshold,
            layout.count_bits,
            frequency_table,
            max(1, num_buckets),
            candidate_limit,
            seed,
        )

    @property
    def visits_all_parts(self) -> bool:
        return self.allowance > 1

    def post(self, batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield postings and their bucket ids. A pair is compared in the size class of its shorter line."""
        for fields, hashes, word_counts in _tokenize_lines(batches, self.seed):
            tokens, sizes = self._ordered_tokens(hashes, word_counts)
            offsets = lengths_to_offsets(sizes)
            max_class = np.searchsorted(_SIZE_CLASS_LIMITS, sizes)
            min_class = np.searchsorted(
                _SIZE_CLASS_LIMITS, _ceil_fraction(self.threshold, sizes)
            )
            for size_class in range(min_class.min(), max_class.max() + 1):
                line_idx = np.flatnonzero(
                    (min_class <= size_class) & (size_class <= max_class)
                )
                class_fields = {
                    name: column[line_idx] for name, column in fields.items()
                }
                class_tokens = tokens.take(
                    concat_ranges(offsets[line_idx], sizes[line_idx])
                )
                postings = self._postings(
                    class_fields, class_tokens, sizes[line_idx], size_class
                )
                yield postings, (postings["list"] >> 1).astype(
                    np.int64
                ) % self.buckets * _NUM_SIZE_CLASSES + size_class

    def propose(self, bucket_id: int, raw_bytes: np.ndarray) -> pa.Table:
        """Return candidate pairs ``(place, earlier)``, plus a row per line needed for verification or the next pass.

        ``has_more`` marks lines that may have more candidates, and ``in_reserve`` lines that may be such a candidate.
        ``is_copy`` marks presumed exact duplicates of the ``earlier`` line, which need neither flag.
        """
        deduplicated, duplicates, predecessors = _collapse_duplicates(
            raw_bytes.view(
                _posting_dtype(bucket_id % _NUM_SIZE_CLASSES, self.threshold)
            )
        )
        bucket = _PostingBucket(deduplicated, self.threshold)
        postings = bucket.postings
        target_count = _CHOICE * self.allowance
        in_reserve = (postings["list"] & 1 == 1) & (not self.visits_all_parts)
        has_more = in_reserve & (postings["role"] & _PROBES > 0)
        pairs = [np.zeros((2, 0), np.int64)]
        max_candidates = np.minimum(
            (bucket.ends - bucket.cursors)[bucket.probes],
            target_count + _LONGEST_STRIDE,
        )
        for chunk in slices_by_weight(max_candidates, 4 * _PAIRS_PER_BATCH):
            candidates = bucket.scan(bucket.probes[chunk], target_count)
            candidates = candidates[:2, np.lexsort((candidates[2], candidates[0]))]
            within_limit = (
                concat_ranges(
                    0, run_starts_and_lengths(run_start_mask(candidates[0]))[1]
                )
                < self.allowance
            )
            pairs.append(candidates[:, within_limit])
            has_more[candidates[0, ~within_limit]] = in_reserve[
                candidates[1, ~within_limit]
            ] = True

        unfinished_probes = bucket.probes[
            bucket.cursors[bucket.probes] < bucket.ends[bucket.probes]
        ]
        has_more[unfinished_probes] = True
        in_reserve[
            bucket.index[
                interval_mask(
                    bucket.cursors[unfinished_probes],
                    bucket.ends[unfinished_probes],
                    len(bucket.index),
                )
            ]
        ] = True
        later_idx, earlier_idx = np.concatenate(pairs, axis=1)
        output_idx = np.concatenate(
            [later_idx, np.union1d(earlier_idx, np.flatnonzero(in_reserve | has_more))]
        )
        earlier_keys = _to_line_keys(postings.take(earlier_idx))
        null_keys = pa.nulls(len(output_idx) - len(later_idx), earlier_keys.type)
        false_flags = np.zeros(len(duplicates), bool)
        return pa.table(
            {
                "place": pa.concat_arrays(
                    [
                        _to_line_keys(postings.take(output_idx)),
                        _to_line_keys(duplicates),
                    ]
                ),
                "earlier": pa.concat_arrays(
                    [earlier_keys, null_keys, _to_line_keys(predecessors)]
                ),
                "has_more": np.append(has_more[output_idx], false_flags),
                "in_reserve": np.append(in_reserve[output_idx], false_flags),
                "is_copy": np.append(np.zeros(len(output_idx), bool), ~false_flags),
            }
        )

    def _ordered_tokens(
        self, hashes: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's distinct token hashes, sorted rarest first, and the token count per line."""
        frequency_levels, _ = self.word_table.value
        keys = hashes >> (64 - _TOKEN_BITS)
        keys |= (
            frequency_levels.take(self._cells(keys)).astype(np.uint64) << _TOKEN_BITS
        )
        line_bits = np.arange(len(word_counts), dtype=np.uint64) << (64 - _LINE_BITS)
        keys |= np.repeat(line_bits, word_counts)
        keys.sort()
        keys = keys.compress(run_start_mask(keys))
        return keys & ((1 << _TOKEN_BITS) - 1), np.diff(
            np.searchsorted(keys, line_bits), append=len(keys)
        )

    def _cells(self, tokens: np.ndarray) -> np.ndarray:
        return (tokens >> (_TOKEN_BITS - self.count_bits)).view(np.int64)

    def _postings(
        self, line_fields: dict, tokens: np.ndarray, sizes: np.ndarray, size_class: int
    ) -> np.ndarray:
        """Build the postings for each line's prefix tokens. The lowest bit of ``list`` marks a sharded posting list."""
        line_records = np.zeros(len(sizes), _posting_dtype(size_class, self.threshold))
        num_bits = 64 << size_class
        for name in ("fingerprint", *dict(_LINE_KEY_FIELDS)):
            line_records[name] = line_fields[name]
        bit_counts = np.bincount(
            segment_ids(sizes) * num_bits + (tokens.view(np.int64) & (num_bits - 1)),
            minlength=len(sizes) * num_bits,
        )
        line_records["bitmap"] = (
            np.packbits(bit_counts.astype(np.uint8) & 1)
            .view("<u8")
            .reshape(-1, 1 << size_class)
        )
        line_records["size"], is_searching = sizes, line_fields["searching"]
        salts = (
            hash_combine(
                line_records["doc_id"], line_records["line_no"] ^ line_records["tag"]
            )
            >> 2
        ).view(np.int64)

        prefix_lengths = sizes - _ceil_fraction(self.threshold, sizes) + 1
        line_idx, positions = segment_ids(prefix_lengths), concat_ranges(
            0, prefix_lengths
        )
        tokens = tokens[lengths_to_offsets(sizes)[line_idx] + positions]
        shard_counts = self.word_table.value[1][self._cells(tokens)]
        shard_offsets = np.zeros(len(line_idx), np.int64)
        if self.visits_all_parts:
            fanout = np.where(is_searching[line_idx], shard_counts, 1)
            line_idx, positions, tokens, shard_counts = (
                np.repeat(column, fanout)
                for column in (line_idx, positions, tokens, shard_counts)
            )
            shard_offsets = concat_ranges(0, fanout)

        postings = line_records.take(line_idx)
        postings["list"] = hash_combine(
            (salts[line_idx] + shard_offsets) % shard_counts, tokens
        ) >> 33 << 1 | (shard_counts > 1)
        postings["left"] = sizes[line_idx] - positions
        postings["role"] = _PROBES * is_searching[line_idx] + _INDEXED * (
            shard_offsets == 0
        )
        return postings


def _count_words(
    texts_df: DataFrame, count_bits: int, seed: int
) -> tuple[np.ndarray, int]:
    """Return the word count per hash bin and the number of non-blank lines, which are counted in one extra bin."""

    def assign_bins(batches: Batches) -> Iterator[np.ndarray]:
        for batch in split_batches_by_size(batches, "text"):
            words = WordBatch.of(batch["text"])
            yield words.hashes(seed) >> (64 - count_bits)
            yield np.full(np.count_nonzero(words.lines()[1]), 1 << count_bits)

    counts = histogram(texts_df.select("text"), assign_bins, (1 << count_bits) + 1)
    return counts[:-1], int(counts[-1])


def _build_frequency_table(
    counts: np.ndarray, postings_per_shard: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash bin's log-scale frequency level and the number of shards for its posting lists."""
    log_counts = np.log1p(counts - counts.min())
    levels = log_counts * (((1 << _LEVEL_BITS) - 1) / max(log_counts.max(), 1))
    return levels.astype(np.uint8), (counts // postings_per_shard + 1).astype(np.int32)


def _meets_jaccard_threshold(
    left_col: str, right_col: str, threshold: Fraction
) -> Column:
    """Check that two lines' word sets have a Jaccard similarity of at least ``threshold``, or of 1 if ``is_copy``."""

    def is_similar(left_text: bytes, right_text: bytes, is_copy: bool) -> bool:
        left_words = set(left_text.split())
        right_words = set(right_text.split())
        min_similarity = 1 if is_copy else threshold
        overlap = len(left_words & right_words)
        return overlap * min_similarity.denominator >= min_similarity.numerator * (
            len(left_words) + len(right_words) - overlap
        )

    def verify(
        left_texts: pa.Array, right_texts: pa.Array, copy_flags: pa.Array
    ) -> pa.Array:
        is_different = pc.not_equal(left_texts, right_texts)
        pair_columns = (
            column.filter(is_different).to_pylist()
            for column in (left_texts, right_texts, copy_flags)
        )
        return pc.replace_with_mask(
            pc.invert(is_different),
            is_different,
            pa.array(map(is_similar, *pair_columns), pa.bool_()),
        )

    return arrow_udf(verify, "boolean")(
        col(left_col).cast("binary"), col(right_col).cast("binary"), "is_copy"
    )


def _get_lines_to_verify(candidates_df: DataFrame) -> DataFrame:
    """Return one row per required line, with its ``candidates`` to verify and its flags for the next pass."""
    candidate = when(
        col("earlier").isNotNull(), struct(col("earlier").alias("place"), "is_copy")
    )
    predecessors_df = candidates_df.filter("is_copy").select(
        col("earlier").alias("place")
    )
    flags = (
        F.max(name).eqNullSafe(True).alias(name) for name in ("has_more", "in_reserve")
    )
    return (
        union_by_name(candidates_df, predecessors_df)
        .groupBy("place")
        .agg(collect_set(candidate).alias("candidates"), *flags)
    )


def _with_line_text(docs: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Add each line's ``text`` to ``lines_df``. Only documents that contain a requested line are split."""
    lines_by_doc_df = lines_df.groupBy("place.doc_id", "place.tag").agg(
        collect_list(struct(*lines_df.columns)).alias("wanted")
    )

    def attach_text(line_texts: Column) -> Column:
        return transform(
            "wanted",
            lambda line: line.withField(
                "text", get(line_texts, line["place"]["line_no"])
            ),
        )

    joined_df = lookup_join(
        docs, hint_hash_join_if_small(lines_by_doc_df), ["doc_id", "tag"]
    )
    return joined_df.select(
        inline(let(split("text", "\n"), attach_text))
    ).dropDuplicates(["place"])


def _verify_candidates(lines_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare each line with its ``candidates``, which must be in ``lines_df``. ``holds`` marks the matching pairs."""
    pairs_df = lines_df.select(col("place").alias("later"), inline("candidates"))
    pairs_df = lookup_join(pairs_df, lines_df, ["place"]).selectExpr(
        "later AS place", "is_copy", "text AS earlier_text"
    )
    pairs_df = lookup_join(pairs_df, lines_df.filter(size("candidates") > 0), ["place"])
    return pairs_df.select(
        "place",
        "is_copy",
        _meets_jaccard_threshold("text", "earlier_text", threshold).alias("holds"),
    )


def _search_with_seed(
    docs: DataFrame, threshold: Fraction, keep: Stager, layout: SetJoinConfig, seed: int
) -> DataFrame | None:
    """Run ``find_near_duplicate_lines`` with one ``seed``. Return None if a hash collision caused a false duplicate."""
    schema = f"place {LINE_KEY_SCHEMA}, earlier {LINE_KEY_SCHEMA}, has_more boolean, in_reserve boolean, is_copy boolean"
    texts_df = docs.selectExpr(
        "struct(doc_id, tag, 0 AS line_no) AS place", "text", "true AS searching"
    )
    match_dfs, candidate_limit = [], 1
    while True:
        candidate_pass = _CandidatePass.over(
            texts_df, threshold, layout, candidate_limit, seed
        )
        to_verify_df = _get_lines_to_verify(
            keep(
                shuffle_records(
                    texts_df,
                    candidate_pass.post,
                    candidate_pass.propose,
                    schema,
                    full_buckets=candidate_pass.buckets,
                )
            )
        )
        lines_df = keep(
            texts_df.drop("searching").join(to_verify_df, "place")
            if match_dfs
            else _with_line_text(docs, to_verify_df)
        )
        results_df = keep(_verify_candidates(lines_df, threshold))
        if not results_df.filter("is_copy AND NOT holds").isEmpty():
            return None
        match_dfs.append(results_df.filter("holds").select("place"))

        resolved_df = match_dfs[-1].distinct().withColumn("done", lit(1))
        next_pass_df = lines_df.filter("has_more OR in_reserve").join(
            resolved_df, "place", "left"
        )
        texts_df = keep(
            next_pass_df.selectExpr(
                "place", "text", "has_more AND done IS NULL AS searching"
            )
        )
        if texts_df.filter("searching").isEmpty():
            return reduce(lambda acc, df: acc.union(df), match_dfs)
        candidate_limit *= _CANDIDATE_LIMIT_GROWTH


def find_near_duplicate_lines(
    docs: DataFrame,
    threshold: Fraction,
    keep: Stager,
    layout: SetJoinConfig = SetJoinConfig(),
) -> DataFrame:
    """Return the key (``place``) of every line that is similar to an earlier one. A key may appear more than once.

    In ``docs``, ``doc_id`` and ``tag`` must uniquely determine ``text``. The first pass reads whole documents. Later
    passes read only the lines that are still needed, each as a separate text.
    """
    return retry_on_collision(partial(_search_with_seed, docs, threshold, keep, layout))
