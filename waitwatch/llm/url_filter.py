"""URL filtering with a static allow/block list, falling back to association rules mined from labelled URLs.

All logic runs in the JVM as Spark SQL expressions.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    lit,
    ln,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
    zeroifnull,
)

from waitwatch.llm.corpus import unpack_documents
from waitwatch.operators.joins import lookup_join
from waitwatch.storage import interim_tables, stage

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class StaticRule:
    """An allow or block rule matching a lowercase ``host``, including its subdomains, and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule must match at least a ``support`` fraction of the blocked URLs, and no fewer than ``least_urls`` of them.
    At least a ``confidence`` fraction of the labelled URLs it matches must be blocked.

    With enough candidate itemsets, some meet these thresholds by chance. A rule and each of its subsets of two or more
    tokens must therefore also exceed the base rate of blocked URLs at the ``significance`` level, Bonferroni-corrected
    over all itemsets of that length. This also terminates the search when tokens are independent of the labels.
    """

    support: float = 0.005
    least_urls: int = 10
    confidence: float = 0.9
    significance: float = 0.05


def _with_url_parts(df: DataFrame) -> DataFrame:
    """Parse ``url`` into ``host``, ``path`` and ``tokens``, which are all empty if it is null or lacks ``://``.

    Tokens are the words in the host, path and query parameter names, prefixed with their URL component.
    Numbers are dropped because they identify individual pages rather than page types.
    """

    def extract_part(group: int) -> Column:
        return regexp_extract(
            coalesce("url", lit("")), r"://([^/?#]*)([^?#]*)([^#]*)", group
        )

    def tokenize(prefix: str, text: Column) -> Column:
        words = array_remove(split(lower(text), r"\P{L}+"), "")
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    url_parts = {
        "host": translate(
            extract_part(1), string.ascii_uppercase, string.ascii_lowercase
        ),
        "path": extract_part(2),
    }
    query_keys = regexp_replace(extract_part(3), "=[^&]*", "")
    tokens = concat(
        tokenize("host", col("host")),
        tokenize("path", col("path")),
        tokenize("query", query_keys),
    )
    return df.withColumns(url_parts).withColumn(
        "tokens", sort_array(array_distinct(tokens))
    )


def _match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``tokens`` set to every rule whose ``antecedent`` it contains.

    The rules form an inverted index: each rule's rarest ``token`` is the join key, so the subset check only runs on
    sets that contain that token.
    """
    candidates = lookup_join(
        token_sets.withColumn("token", explode("tokens")), rules, ["token"]
    )
    return candidates.filter(size(array_except("antecedent", "tokens")) == 0)


def _count_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("blocked", "labelled")]


def _chernoff_score(share: float) -> Column:
    """Return the negative log Chernoff bound on the probability of this many blocked URLs at base rate ``share``."""

    def kl_term(count: Column, expected_rate: float) -> Column:
        return zeroifnull(
            count * ln(try_divide(count, col("labelled") * expected_rate))
        )

    blocked = col("blocked")
    labelled = col("labelled")
    return when(
        blocked > share * labelled,
        kl_term(blocked, share) + kl_term(labelled - blocked, 1 - share),
    ).otherwise(0.0)


def _build_transactions(
    token_sets: DataFrame, candidate_tokens: DataFrame
) -> DataFrame:
    """Restrict each ``tokens`` set to ``candidate_tokens``, order it rarest first, and sum the counts per set."""
    exploded = token_sets.withColumnRenamed("tokens", "whole").withColumn(
        "token", explode("whole")
    )
    with_frequency = lookup_join(
        exploded, candidate_tokens.selectExpr("token", "labelled AS urls"), ["token"]
    )
    sorted_tokens = sort_array(collect_list(struct("urls", "token")))["token"]
    transactions = with_frequency.groupBy("whole", "blocked", "labelled").agg(
        sorted_tokens.alias("tokens")
    )
    return transactions.groupBy("tokens").agg(*_count_aggregates())


def _extended(
    baskets: DataFrame, unconfident: DataFrame, least: int, confidence: float
) -> DataFrame:
    """Extend each ``unconfident`` antecedent by one token and return counts for those that are or may lead to a rule.

    A candidate needs at least ``least`` blocked URLs and one basket that reaches ``confidence``, since no aggregate
    of baskets can reach it otherwise. Every subset formed by removing one token must be in ``unconfident`` and match
    more allowed URLs than the candidate. A token that excludes no allowed URLs here excludes none in a longer rule
    either, making that rule a redundant specialization of the one without the token. As a result, tokens that always
    co-occur are never combined further.
    """
    last_position = array_position("tokens", element_at("antecedent", -1))
    matches = _match_rules(baskets, unconfident.select("antecedent", "token"))
    matches = matches.withColumn(
        "next", explode(F.slice("tokens", last_position + 1, size("tokens")))
    )
    grouped = matches.groupBy(
        array_append("antecedent", col("next")).alias("antecedent"), "token"
    )
    candidate_stats = grouped.agg(
        *_count_aggregates(), F.max(expr("blocked / labelled")).alias("best")
    )
    candidates = candidate_stats.filter(
        (col("blocked") >= least) & (col("best") >= confidence)
    ).drop("best")

    subsets = explode(
        transform("antecedent", lambda token: array_remove("antecedent", token))
    )
    subset_counts = unconfident.selectExpr(
        "antecedent AS part", "labelled - blocked AS allowed"
    )
    improved = lookup_join(
        candidates.withColumn("part", subsets), subset_counts, ["part"]
    ).filter("labelled - blocked < allowed")
    return (
        improved.groupBy(*candidates.columns)
        .count()
        .filter(col("count") == size("antecedent"))
        .drop("count")
    )


def mine_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine association rules of the form "tokens => blocked" from rows with a ``url`` and a boolean ``blocked``.

    Each rule has an ``antecedent``, the ``token`` it is indexed by, its ``support`` as a count of blocked URLs, and
    its ``confidence``. Specializations of another rule are omitted. All other rules, of any length, are found by
    an Apriori-style search that extends low-confidence itemsets one token at a time. Unlabelled rows are ignored and
    duplicate rows are each counted. Returns no rules if there are no blocked URLs.
    """
    confidence = col("blocked") / col("labelled")
    is_rule = confidence >= config.confidence
    with interim_tables(labelled_urls.sparkSession) as materialize:
        examples = labelled_urls.select("url", col("blocked").cast("int")).filter(
            "blocked IS NOT NULL"
        )
        token_sets = materialize(
            _with_url_parts(examples)
            .withColumn("labelled", lit(1))
            .groupBy("tokens")
            .agg(*_count_aggregates())
        )
        num_blocked, num_urls = (
            total or 0 for total in token_sets.agg(*_count_aggregates()).first()
        )
        min_support = max(config.least_urls, math.ceil(config.support * num_blocked), 1)
        token_counts = (
            token_sets.withColumn("token", explode("tokens"))
            .groupBy("token")
            .agg(*_count_aggregates())
        )
        itemsets = materialize(
            token_counts.filter(col("blocked") >= min_support).withColumn(
                "antecedent", array("token")
            )
        )

        num_frequent_tokens, length = itemsets.count(), 1

        def is_significant(length: int) -> Column:
            num_tests = max(math.comb(num_frequent_tokens, length), 1)
            return _chernoff_score(num_blocked / max(num_urls, 1)) >= math.log(
                num_tests
            ) - math.log(config.significance)

        baskets = materialize(
            _build_transactions(token_sets, itemsets.filter(~is_rule))
        )
        rules = itemsets.filter(is_rule & is_significant(length))
        while not (unconfident := itemsets.filter(~is_rule)).isEmpty():
            length += 1
            itemsets = materialize(
                _extended(baskets, unconfident, min_support, config.confidence).filter(
                    is_significant(length)
                )
            )
            rules = rules.unionByName(itemsets.filter(is_rule))

        metric_cols = col("blocked").alias("support"), confidence.alias("confidence")
        return stage(
            rules.select(
                sort_array("antecedent").alias("antecedent"), "token", *metric_cols
            )
        )


def _match_static_rule(rules: Sequence[StaticRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching static rule, breaking ties by list order."""
    host = concat(lit("."), col("host"))
    cases = []
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        is_match = host.endswith(f".{rule.host}") & col("path").startswith(rule.path)
        cases.append(
            when(
                is_match,
                struct(
                    lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
                ),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame | None = None,
    listed: Sequence[StaticRule] = (),
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``mined_rule``, ``confidence`` and ``verdict``.

    A matching static rule from ``listed`` takes precedence and is reported in ``rule``. Otherwise the URL is blocked
    if a rule from ``mine_rules`` matches. The highest-confidence match is reported in ``mined_rule``, with ties going
    to the antecedent that sorts last. A null or malformed URL has an empty host and path and is allowed.

    Every row is classified, including duplicates. Other columns are preserved, and existing columns with the names
    above are overwritten. Very long URLs are not truncated, and empty input returns no rows.
    """
    df = _with_url_parts(pages.select("url", struct("*").alias("doc"))).withColumn(
        "listed", _match_static_rule(listed)
    )
    if mined_rules is None:
        df = df.withColumn(
            "best",
            lit(None).cast("struct<confidence: double, antecedent: array<string>>"),
        )
    else:
        matches = _match_rules(df.select("tokens").distinct(), mined_rules)
        best_matches = matches.groupBy("tokens").agg(
            F.max(struct("confidence", "antecedent")).alias("best")
        )
        df = lookup_join(df, best_matches, ["tokens"], "left")
    verdict = coalesce(
        "listed.verdict", when(col("best").isNull(), ALLOW).otherwise(BLOCK)
    )
    source_cols = {
        "rule": "listed.name",
        "mined_rule": "best.antecedent",
        "confidence": "best.confidence",
    }
    output_cols = {
        name: col(source)
        for name, source in ({"host": "host", "path": "path"} | source_cols).items()
    }
    return unpack_documents(df, output_cols | {"verdict": verdict})
