"""Quality filtering in pure Spark SQL: rejects documents that are statistical outliers for their language and source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_replace,
    rint,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from waitwatch.functions.binding import let
from waitwatch.llm.corpus import (
    join_on_doc_key,
    unpack_documents,
    document_key,
    with_document_key,
)
from waitwatch.llm.robust import chi_square_quantile, fit_mcd, squared_mahalanobis
from waitwatch.llm.words import has_word, split_words
from waitwatch.operators.joins import lookup_join
from waitwatch.storage import stage

# Maps each feature, transformed to be roughly normal, to the minimum spread expected in ordinary prose.
# The two repetition ratios are bounded, so their spreads must be small enough to allow outliers: in a cohort with no
# repetition, about 32% repeated words or 61% duplicate lines is enough to reject a document.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / n_words)": 0.06,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_repeat_words / n_words))": 0.1,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
}
_QUANTIZATION_STEPS = 64
_SYMBOLS = "#*$%&|<>"
_COHORT_COLUMNS = ("lang", "source")
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityConfig:
    """Two fixed thresholds, plus outlier detection settings for the documents that pass them.

    ``support`` is the fraction of a cohort assumed to be inliers, and ``false_rejects`` is the allowed false rejection
    rate under a normal distribution.
    """

    least_words: int = 50
    most_repeat_percent: int = 50
    support: float = 0.6
    false_rejects: float = 1e-6


def _window(words: Column, start: Column) -> list[Column]:
    return [get(words, pos) for pos in (start, start + 1, start + 2)]


def _candidate_repeat_starts(words: Column) -> Column:
    """Return the start positions of word trigrams whose hash occurs more than once, a superset of the repeated trigrams."""

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(F.hash(*_window(words, start)).cast("long"), 32) + start

    def find_colliding_starts(sorted_keys: Column) -> Column:
        def matches_next_hash(index: Column) -> Column:
            return shiftright(get(sorted_keys, index), 32) == shiftright(
                get(sorted_keys, index + 1), 32
            )

        def unpack_start_pair(index: Column) -> Column:
            return array(
                *(
                    get(sorted_keys, pos).bitwiseAND(0x7FFFFFFF).cast("int")
                    for pos in (index, index + 1)
                )
            )

        return array_distinct(
            flatten(transform(F.filter(starts, matches_next_hash), unpack_start_pair))
        )

    starts = sequence(lit(0), size(words) - 3)
    return let(
        sort_array(transform(starts, pack_hash_and_start)), find_colliding_starts
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Sorting makes equal trigrams adjacent. Strings sort far more slowly than integers, so only candidates are built as strings.
    """

    def build_trigram(start: Column) -> Column:
        return struct(
            concat_ws(" ", *_window(words, start)).alias("words"), start.alias("at")
        )

    def count_covered_words(trigrams: Column) -> Column:
        def is_repeated(trigram: Column, index: Column) -> Column:
            prev_words, next_words = (
                get(trigrams, pos)["words"] for pos in (index - 1, index + 1)
            )
            return (trigram["words"] == prev_words) | (trigram["words"] == next_words)

        spans = transform(
            F.filter(trigrams, is_repeated)["at"],
            lambda start: array(start, start + 1, start + 2),
        )
        return size(array_distinct(flatten(spans)))

    candidates = sort_array(transform(_candidate_repeat_starts(words), build_trigram))
    return when(size(words) > 3, let(candidates, count_covered_words)).otherwise(0)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's key, language, source and counts over its full text. All counts are 0 for null text."""
    text, words, lines, symbols_and_capitals = map(
        col, ("text", "words", "lines", "marks")
    )
    keyed_docs = docs.select(
        document_key(*_COHORT_COLUMNS),
        *_COHORT_COLUMNS,
        coalesce(text, lit("")).alias("text"),
    )
    derived_columns = {
        "words": split_words(text),
        "lines": F.filter(split(text, "\n"), has_word),
        "marks": regexp_replace(text, rf"[^{_SYMBOLS}\p{{Lu}}]+", ""),
    }
    n_capitals = length(regexp_replace(symbols_and_capitals, f"[{_SYMBOLS}]", ""))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": length(symbols_and_capitals) - n_capitals,
        "n_capitals": n_capitals,
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    count_columns = (counts[name].cast("long").alias(name) for name in _COUNT_COLUMNS)
    return keyed_docs.withColumns(derived_columns).select(
        "doc_key", "lang", "source", *count_columns
    )


def evaluate_quality(
    docs: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``doc_key``, counts, ``base_failed``, robust ``distance`` and ``kept`` flag.

    A text fails the base rules if it is too short (including null or empty) or too repetitive. The remaining texts
    are scored by Mahalanobis distance from the minimum covariance determinant (MCD) estimate for their language and
    source. That estimate is shrunk toward the language-level one, which is in turn shrunk toward the corpus-level one,
    with stronger shrinkage for smaller cohorts. The distance threshold is inclusive.

    A null language or source is treated as an ordinary value. Identical statistics are deduplicated before fitting, so
    heavily duplicated documents cannot dominate the estimate; duplicate rows get the same result. The id may be null;
    neither it nor any extra column affects the result. Texts are never truncated, and empty input returns no rows.
    """
    too_short = col("n_words") < max(config.least_words, 1)
    too_repetitive = 100 * col("n_repeat_words") > config.most_repeat_percent * col(
        "n_words"
    )
    base_passed = ~col("base_failed")
    feature_columns = {
        f"x{index}": when(
            base_passed,
            rint(expr(feature) * (_QUANTIZATION_STEPS / spread)) / _QUANTIZATION_STEPS,
        )
        for index, (feature, spread) in enumerate(FEATURES.items())
    }
    stats = (
        stage(compute_text_statistics(docs))
        .withColumn("base_failed", too_short | too_repetitive)
        .withColumns(feature_columns)
    )

    stats = stats.withColumn(
        "cohort", array(*(col(name).cast("string") for name in _COHORT_COLUMNS))
    )
    cohort_levels = explode(
        array(
            *(F.slice("cohort", 1, depth) for depth in range(len(_COHORT_COLUMNS) + 1))
        )
    )
    points = stats.filter(base_passed).select(
        cohort_levels.alias("cohort"), *_COUNT_COLUMNS, *feature_columns
    )
    estimates = fit_mcd(
        points.distinct().drop(*_COUNT_COLUMNS),
        len(FEATURES),
        config.support,
        len(_COHORT_COLUMNS),
    )

    stats = lookup_join(stats, estimates, ["cohort"], "left").withColumn(
        "distance", sqrt(squared_mahalanobis(len(FEATURES)))
    )
    is_kept = base_passed & (
        col("distance")
        <= chi_square_quantile(1 - config.false_rejects, len(FEATURES)) ** 0.5
    )
    return stats.select(
        "doc_key.doc_id",
        "doc_key",
        *_COUNT_COLUMNS,
        "base_failed",
        "distance",
        is_kept.alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, config: QualityConfig = QualityConfig()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    rejected_keys = stage(
        evaluate_quality(docs, config).filter("NOT kept").select("doc_key").distinct()
    )
    return unpack_documents(
        join_on_doc_key(
            with_document_key(docs, *_COHORT_COLUMNS), rejected_keys, "left_anti"
        )
    )
