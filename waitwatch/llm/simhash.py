"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from waitwatch.llm.anchors import link_fingerprints
from waitwatch.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from waitwatch.llm.corpus import unpack_documents, document_key, with_document_key, pick
from waitwatch.llm.words import WordBatch, apply_text_udf
from waitwatch.operators.graph import connected_components
from waitwatch.operators.joins import lookup_join
from waitwatch.storage import interim_tables, stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = WordBatch.of(texts)
    normalized, offsets = words.single_spaced()
    normalized, hash_fn = normalized.lower(), xxhash.xxh64_intdigest
    shingle_widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - shingle_widths + 1, 0)
    shingle_starts = concat_ranges(
        lengths_to_offsets(words.counts)[:-1], shingle_counts
    )
    byte_ranges = zip(
        offsets[shingle_starts].data,
        (offsets[shingle_starts + np.repeat(shingle_widths, shingle_counts)] - 1).data,
    )
    hashes = np.fromiter(
        (hash_fn(normalized[start:end], HASH_SEED) for start, end in byte_ranges),
        "<u8",
        len(shingle_starts),
    )

    # Count set bits from a histogram of byte values, which takes 8 passes instead of 64.
    bin_offsets = 256 * segment_ids(shingle_counts)
    bit_counts = []
    for byte_values in hashes.view(np.uint8).reshape(-1, 8).T:
        bit_counts.append(
            np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ _BYTE_BITS
        )
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``doc_key``, 64-bit ``fingerprint``, ``component_id`` and ``leads`` flag.

    Each text is ASCII-lowercased and split into shingles of ``shingle_words`` consecutive words joined by spaces; a
    shorter text forms a single shingle. A fingerprint bit is set if it is set in the XXH64 of more than half of the
    shingles. Fingerprints within Hamming distance ``max_distance`` are linked into connected components. A component
    takes its smallest document id as ``component_id``, and ``leads`` marks that document as its representative.
    Fingerprints are deduplicated before linking, however many documents share them.

    A text without words has fingerprint 0, which is linked like any other. A row with a null id is also linked, but
    is the representative only if its component has no ids, in which case ``component_id`` is null. Duplicate rows
    get the same result, different texts with the same id are evaluated separately, and other columns are ignored.
    A bit set in exactly half of the shingles is 0. A very long text is hashed in full in its own batch, and an
    empty input returns no rows.
    """
    fingerprint = apply_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", col("text")
    )
    fingerprints_df = stage(
        docs.select(document_key(), fingerprint.alias("fingerprint"))
    )
    sort_key = struct(col("doc_key.doc_id").isNull().alias("nameless"), "doc_key")
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    with interim_tables(docs.sparkSession) as materialize:
        edges_df = materialize(
            link_fingerprints(distinct_df.select("fingerprint"), max_distance)
        )
        components_df = stage(
            connected_components(edges_df, "one", "other").toDF("fingerprint", "root")
        )

    def with_component_root(df: DataFrame) -> DataFrame:
        return lookup_join(df, components_df, ["fingerprint"], "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )

    representatives_df = (
        with_component_root(distinct_df)
        .groupBy("root")
        .agg(F.min("first")["doc_key"].alias("leader"))
    )
    return lookup_join(
        with_component_root(fingerprints_df), representatives_df, ["root"]
    ).selectExpr(
        "doc_key.doc_id",
        "doc_key",
        "fingerprint",
        "leader.doc_id AS component_id",
        "doc_key = leader AS leads",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one representative row, with all its columns, for each group from ``find_near_duplicate_groups``."""
    representatives_df = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .filter("leads")
        .select("doc_key")
        .distinct()
    )
    return unpack_documents(pick(with_document_key(docs), representatives_df))
