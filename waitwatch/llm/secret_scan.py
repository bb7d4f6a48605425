"""Incremental secret scanning across all versions of all files, deduplicated by content hash.

A *blob* is a text identified by its SHA-256. The *ledger* is an append-only Parquet directory that records which
rule versions each blob has been scanned with, and their findings. It stores only offsets, never the
secrets themselves. All scanning runs as Spark SQL expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    first,
    flatten,
    inline,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from waitwatch.functions.binding import let
from waitwatch.llm.corpus import unpack_documents
from waitwatch.operators.joins import lookup_join
from waitwatch.storage import Location

LEDGER_SCHEMA = "blob_id binary, rules array<string>, findings array<struct<rule: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """A rule that finds leftmost, non-overlapping matches of a Java regex ``pattern``.

    The pattern must not match the empty string. A match is reported if its capture ``group`` has at least
    ``min_length`` characters. Groups other than 0 are extracted by reapplying the pattern to the matched
    text alone, so such patterns must not use lookarounds.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes with the rule's definition, so that editing a rule triggers a rescan."""
        definition = f"{self.group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:16]}"


# Values assigned to credential-like names, AWS access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# PEM private key headers, JSON Web Tokens, and passwords embedded in URLs.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def _blob_content() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _blob_id() -> Column:
    return unhex(sha2(_blob_content(), 256)).alias("blob_id")


def read_ledger(spark: SparkSession, location: str) -> DataFrame:
    """Read the ledger, which has one row per scan of a blob. Create an empty ledger if none exists."""
    Location(spark, location).create_folder()
    return spark.read.schema(LEDGER_SCHEMA).parquet(location)


def _find_matches(text: Column, rule: SecretRule) -> Column:
    """Return a rule's matches in order, each with its length, ``gap`` from the previous match and ``min_length`` check."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        captured = (
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return struct(
            lit(rule.version).alias("rule"),
            length(gap).alias("gap"),
            length(match).alias("length"),
            (length(captured) >= rule.min_length).alias("counts"),
        )

    def zip_with_gaps(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        return when(size(matches) > 0, zip_with(matches, gaps, build_match_struct))

    return let(regexp_extract_all(text, lit(rule.pattern), 0), zip_with_gaps)


def _scan(pending_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob's ``text`` with the rule versions in its ``rules`` column and return the new ledger rows."""
    rule_matches = [
        when(array_contains("rules", rule.version), _find_matches(col("text"), rule))
        for rule in rules
    ]
    matches_df = pending_df.select(
        "blob_id",
        "rules",
        posexplode_outer(flatten(array_compact(array(*rule_matches)))),
    )
    cumulative_window = Window.partitionBy("blob_id", "rule").orderBy("pos")
    offsets_df = matches_df.select("*", "col.*").withColumn(
        "end", F.sum(col("gap") + col("length")).over(cumulative_window)
    )
    finding = when(
        col("counts"),
        struct("rule", (col("end") - col("length")).alias("start"), "end"),
    )
    return offsets_df.groupBy("blob_id").agg(
        first("rules").alias("rules"), collect_list(finding).alias("findings")
    )


def update_ledger(
    versions_df: DataFrame,
    ledger_location: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> None:
    """Scan and append the (blob, rule version) pairs for ``versions_df`` that are not yet in the ledger.

    A scan and its findings are stored in the same row, so an interrupted update never records a partial scan,
    and the next update processes the remaining pairs.
    """
    if not rules:
        raise ValueError("give at least one rule")
    ledger_df = read_ledger(versions_df.sparkSession, ledger_location)
    scanned_df = ledger_df.groupBy("blob_id").agg(
        flatten(collect_set("rules")).alias("seen")
    )
    blobs_df = versions_df.select(
        _blob_id(), _blob_content().alias("text")
    ).dropDuplicates(["blob_id"])
    pending_rules = array_except(
        lit([rule.version for rule in rules]), coalesce("seen", array())
    )
    pending_df = (
        blobs_df.join(scanned_df, "blob_id", "left")
        .withColumn("rules", pending_rules)
        .filter(size("rules") > 0)
    )
    _scan(pending_df, rules).write.mode("append").parquet(ledger_location)


def scan_history(
    versions_df: DataFrame,
    ledger_location: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Update the ledger and return ``versions_df`` with the ``blob_id`` and ``findings`` of each row's text.

    ``versions_df`` has a ``text`` column and any identifying columns, such as a path and a revision. Findings have a
    ``kind``, and ``start`` and exclusive ``end`` offsets in code points. They are sorted by start and then by position
    in ``rules``; findings from rule versions that are no longer in ``rules`` are excluded.

    Null text is treated as the empty blob, which has no findings. Every input row is returned, including duplicates,
    with its other columns unchanged, including nulls; existing ``blob_id`` or ``findings`` columns are replaced.
    Very long texts are scanned in full. Empty input returns no rows and adds nothing to the ledger.
    """
    update_ledger(versions_df, ledger_location, rules)
    ledger_df = read_ledger(versions_df.sparkSession, ledger_location)
    rule_position = array_position(
        lit([rule.version for rule in rules]), col("rule")
    ).cast("int")
    active_findings_df = (
        ledger_df.select("blob_id", inline("findings"))
        .withColumn("place", rule_position)
        .filter("place > 0")
    )
    blob_findings_df = active_findings_df.groupBy("blob_id").agg(
        collect_set(struct("start", "place", "end")).alias("found")
    )

    def resolve_kind(finding: Column) -> Column:
        kind = element_at(lit([rule.kind for rule in rules]), finding["place"])
        return struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    joined_df = lookup_join(
        versions_df.select(_blob_id(), struct("*").alias("doc")),
        blob_findings_df,
        ["blob_id"],
        "left",
    )
    findings = coalesce(transform(sort_array("found"), resolve_kind), array())
    return unpack_documents(
        joined_df, {"blob_id": lower(F.hex("blob_id")), "findings": findings}
    )
