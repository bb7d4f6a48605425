"""Line-level deduplication: remove exact and near duplicates of lines that occur earlier in the corpus."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    collect_set,
    concat_ws,
    get,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from waitwatch.functions.binding import let
from waitwatch.llm.corpus import join_on_doc_key, with_compact_key, unpack_documents
from waitwatch.llm.set_join import SetJoinConfig, find_near_duplicate_lines
from waitwatch.llm.words import SMALL_BATCH_CONF, has_word
from waitwatch.session import changed_settings
from waitwatch.storage import interim_tables, stage


def _with_duplicate_line_numbers(
    docs: DataFrame, threshold: float, layout: SetJoinConfig
) -> DataFrame:
    """Return each document as ``doc``, with its duplicate line numbers in ``removed`` (null if there are none)."""
    if not 0.001 <= threshold <= 1:
        raise ValueError("the threshold must lie between 0.001 and 1")
    keyed_docs = with_compact_key(docs)
    texts = keyed_docs.selectExpr("doc_key.*", "string(doc.text) AS text").filter(
        col("doc_id").isNotNull()
    )
    with interim_tables(docs.sparkSession) as stager, changed_settings(
        docs.sparkSession, SMALL_BATCH_CONF
    ):
        duplicates = find_near_duplicate_lines(
            texts, Fraction(threshold).limit_denominator(10_000), stager, layout
        )
        per_document = (
            duplicates.select("place.*")
            .groupBy("doc_id", "tag")
            .agg(collect_set("line_no").alias("removed"))
        )
        removed_lines = stage(
            per_document.select(struct("doc_id", "tag").alias("doc_key"), "removed")
        )
    return join_on_doc_key(keyed_docs, removed_lines)


def _deduplicated_text() -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_line_nos = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return concat_ws(
            "\n", transform(retained_line_nos, lambda line_no: get(lines, line_no))
        )

    text = col("doc.text").cast("string")
    return when(col("removed").isNull(), text).otherwise(
        let(split(text, "\n"), join_retained_lines)
    )


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, layout: SetJoinConfig = SetJoinConfig()
) -> DataFrame:
    """Remove lines that match an earlier line from each ``text``, and add ``n_lines`` and ``n_removed_lines``.

    Lines are split on line feeds. Two lines match if the Jaccard similarity of their word sets is at least
    ``threshold``. A line is earlier if its document has a smaller id or it comes first in the same document, even if
    it is itself removed. There are no false negatives; see ``set_join`` for how matches are found and verified.

    Lines with no words are kept. A null text stays null and has 0 lines, and a text with every line removed becomes
    empty. Rows with a null id cannot be ordered, so they are left unchanged and never matched against. Rows with the
    same id and text count as one document and all get the same result; different texts with the same id are ordered
    by digest. Very long texts and lines are compared in full, and empty input gives empty output. Other columns are
    preserved; existing columns named like the two counts are overwritten.
    """
    newline_count = octet_length("doc.text") - octet_length(
        replace("doc.text", lit("\n"))
    )
    updated_columns = {
        "text": _deduplicated_text(),
        "n_lines": zeroifnull(newline_count + 1).cast("long"),
        "n_removed_lines": zeroifnull(array_size("removed")).cast("long"),
    }
    return unpack_documents(
        _with_duplicate_line_numbers(docs, threshold, layout), updated_columns
    )


def remove_duplicate_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    layout: SetJoinConfig = SetJoinConfig(),
    least_words: int = 1,
) -> DataFrame:
    """Deduplicate lines like ``dedup_lines``, but update only ``text`` and add no columns.

    A document is dropped if it had at least ``least_words`` words and deduplication leaves fewer. The exception is a
    document left with no words at all: it is a full duplicate, so its row is kept like that of any other duplicate.
    """

    def has_min_words(text: Column) -> Column:
        return text.rlike(rf"\A\s*+(?:\S++\s*+){{{least_words}}}")

    is_fragment = let(
        _deduplicated_text(),
        lambda deduped: ~has_min_words(deduped) & has_word(deduped),
    )
    should_drop = (
        col("removed").isNotNull()
        & is_fragment
        & has_min_words(col("doc.text").cast("string"))
    )
    return unpack_documents(
        _with_duplicate_line_numbers(docs, threshold, layout).filter(~should_drop),
        {"text": _deduplicated_text()},
    )
