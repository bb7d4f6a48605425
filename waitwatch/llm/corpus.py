"""Helpers for building document keys and joining results computed on narrow rows back to the full documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    zeroifnull,
)

from waitwatch.operators.joins import hint_hash_join_if_small, lookup_join
from waitwatch.operators.ordered import with_running_aggregates
from waitwatch.storage import stage

DIGEST_BYTES = 16


def digest(text: Column, *labels: Column) -> Column:
    """Return the first 128 bits of the SHA-256 of ``text`` and short ``labels``. Null and empty hash differently."""
    header = to_json(
        array(*(value.cast("string") for value in (text.isNull(), *labels)))
    )
    return unhex(
        substring(
            sha2(concat_ws("", header, text.cast("string")), 256), 1, 2 * DIGEST_BYTES
        )
    )


def _build_doc_key(id_col: str, tag: Column) -> Column:
    return struct(col(id_col).cast("long").alias("doc_id"), tag.alias("tag")).alias(
        "doc_key"
    )


def document_key(*label_cols: str) -> Column:
    """Build the ``doc_key`` struct from the document ID and a ``tag``, the ``digest`` of its text and ``label_cols``.

    Using a struct makes the join key null-safe: it still matches when the ID is null.
    """
    return _build_doc_key("doc_id", digest(col("text"), *map(col, label_cols)))


def with_document_key(docs_df: DataFrame, *label_cols: str) -> DataFrame:
    """Return each row's ``doc_key``, with the original columns nested in a ``doc`` struct to avoid name collisions."""
    return docs_df.select(document_key(*label_cols), struct("*").alias("doc"))


def with_compact_key(docs_df: DataFrame) -> DataFrame:
    """Like ``with_document_key``, but with a small integer ``tag``, for operators that repeat the key per line or word.

    The tag numbers the distinct texts that share an ID, in digest order. Rows with a null ID all get tag 0.
    """
    nested_df = docs_df.select(struct("*").alias("doc"))
    duplicate_ids_df = stage(
        docs_df.groupBy("doc_id")
        .count()
        .filter("doc_id IS NOT NULL AND count > 1")
        .select("doc_id")
    )
    if duplicate_ids_df.isEmpty():
        return nested_df.select(_build_doc_key("doc.doc_id", lit(0)), "doc")
    versions_df = (
        lookup_join(docs_df.select("doc_id", "text"), duplicate_ids_df, ["doc_id"])
        .select(document_key())
        .distinct()
    )
    numbered_df = with_running_aggregates(
        versions_df.select("doc_key", "doc_key.*"),
        ["doc_id"],
        ["tag"],
        {"number": lit(1)},
    )
    nested_df = lookup_join(
        with_document_key(docs_df),
        stage(numbered_df.select("doc_key", "number")),
        ["doc_key"],
        "left",
    )
    return nested_df.select(
        _build_doc_key("doc.doc_id", zeroifnull("number").cast("int")), "doc"
    )


def join_on_doc_key(
    keyed_df: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join keyed documents to ``results_df``, which must have at most one row per ``doc_key``.

    Uses a hash join when each partition's results fit in memory, so the texts are streamed without sorting.
    """
    return lookup_join(keyed_df, hint_hash_join_if_small(results_df), ["doc_key"], how)


def pick(keyed_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_key`` and inner join them to ``results_df``. See also ``join_on_doc_key``.

    Duplicates are dropped map-side before the shuffle, and the join reuses that shuffle.
    """
    return keyed_df.dropDuplicates(["doc_key"]).join(results_df, "doc_key")


def unpack_documents(
    keyed_df: DataFrame, updates: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``doc`` struct back into top-level columns, adding or replacing the columns in ``updates``."""
    doc = col("doc")
    for name, value in (updates or {}).items():
        doc = doc.withField(name, value)
    return keyed_df.select(doc.alias("doc")).select("doc.*")
