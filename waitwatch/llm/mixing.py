"""Mix sources to target weights by sampling whole documents whose sizes add up to each source's token budget."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from waitwatch.llm.corpus import unpack_documents, document_key, with_document_key, pick
from waitwatch.llm.knapsack import solve_bounded_subset_sum
from waitwatch.llm.words import WordBatch, apply_text_udf
from waitwatch.operators.joins import lookup_join
from waitwatch.operators.ordered import with_row_numbers, with_running_aggregates
from waitwatch.storage import stage


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: the output is ``share`` times the corpus size, with at most ``most_copies`` copies per document."""

    share: float = 1.0
    most_copies: int = 3
    seed: int = 0


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, ordered by code point with nulls last."""
    sources = docs.select(col("source").isNull().alias("unnamed"), "source").distinct()
    numbered = with_row_numbers(sources, ["unnamed", "source"], "number", first=0)
    weight = get(
        lit([float(weight) for weight in cycle]),
        (col("number") % len(cycle)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def _with_target_sizes(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess until no source's ``target`` exceeds its cap."""
    cap = config.most_copies * col("source_size")
    weight = col("weight")
    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= tokens_per_weight * weight
        totals = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        corpus_size, capped_size, uncapped_weight = (
            value or 0 for value in totals.first()
        )
        if (
            not uncapped_weight
            or (
                new_rate := (config.share * corpus_size - capped_size) / uncapped_weight
            )
            <= tokens_per_weight
        ):
            return sources.withColumn(
                "target", least(cap.cast("double"), tokens_per_weight * weight)
            )
        tokens_per_weight = new_rate


def _compute_quotas(size_counts: DataFrame, seed: int) -> DataFrame:
    """Per source and size, compute the number of full ``passes`` and how many documents get an ``extra`` copy.

    A source with n tokens has fewer than sqrt(2n) + 1 distinct sizes, so its counts fit in one task at any scale.
    """

    def compute_source_quotas(table):
        table = table.sort_by("size")
        sizes = table["size"].to_numpy()
        counts = table["count"].to_numpy()
        passes = 0
        extra = np.zeros_like(counts)
        has_tokens = sizes > 0
        if has_tokens.any():
            passes, remaining = divmod(
                round(table["target"][0].as_py()), table["source_size"][0].as_py()
            )
            extra[has_tokens] = solve_bounded_subset_sum(
                sizes[has_tokens], counts[has_tokens], remaining, seed
            )
        return table.append_column(
            "passes", pa.array(passes * has_tokens)
        ).append_column("extra", pa.array(extra))

    schema = size_counts.withColumns(
        {name: lit(None).cast("long") for name in ("passes", "extra")}
    ).schema
    return size_counts.groupBy("origin").applyInArrow(compute_source_quotas, schema)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``doc_key``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    ``weights`` maps each ``source`` to a ``weight``; missing sources get weight 0. ``size`` is a column of token
    counts and defaults to the word count. Each source is repeated in full as many times as fits in its target.
    To fill the remaining budget, its documents are counted by exact size, a bounded knapsack decides how many
    of each size to select, and those with the smallest seeded hashes are selected. The result is deterministic.

    A null source is treated like any other. Documents of size 0 or null are never selected. Every row counts as a
    document, including duplicates and rows with a null id. Documents are never split, however long, and if two
    sums are equally close to a target the smaller is used. Empty input gives empty output. Other columns are
    ignored.
    """
    if size is None:
        size = apply_text_udf(
            lambda texts: pa.array(WordBatch.of(texts).counts), "long", col("text")
        )
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    doc_sizes = stage(
        docs.select(
            document_key("source"),
            source_key,
            greatest(size.cast("long"), lit(0)).alias("size"),
        )
    )
    size_counts = stage(doc_sizes.groupBy("origin", "size").count())

    token_rows = size_counts.select(
        "origin", (col("size") * col("count")).alias("tokens"), lit(0.0).alias("weight")
    )
    weight_rows = weights.select(
        source_key, lit(0).alias("tokens"), col("weight").cast("double")
    )
    aggregates = [F.sum("tokens").alias("source_size"), F.max("weight").alias("weight")]
    sources = _with_target_sizes(
        stage(token_rows.union(weight_rows).groupBy("origin").agg(*aggregates)), config
    )
    quotas = _compute_quotas(size_counts.join(sources, "origin"), config.seed)

    hashed = doc_sizes.withColumn("draw", xxhash64(lit(config.seed), "doc_key"))
    ranked = with_running_aggregates(
        hashed, ["size", "origin"], ["draw", "doc_key"], sums={"ahead": lit(1)}
    )
    copies = col("passes") + (col("ahead") < col("extra")).cast("long")
    return lookup_join(ranked, quotas, ["origin", "size"]).select(
        "doc_key.doc_id",
        "doc_key",
        "origin.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Return each document, with all its columns, repeated as ``plan_mix`` specifies and in seeded random order."""
    plan = plan_mix(docs, weights, config, size).filter("copies > 0")
    selected = pick(
        with_document_key(docs, "source"),
        plan.groupBy("doc_key").agg(F.sum("copies").alias("copies")),
    )
    replicated = selected.withColumn("copy", explode(sequence(lit(1), "copies")))
    hashed = replicated.withColumn(
        "draw", xxhash64(lit(config.seed), "copy", "doc_key")
    )
    return unpack_documents(hashed.repartition("draw").sortWithinPartitions("draw"))
