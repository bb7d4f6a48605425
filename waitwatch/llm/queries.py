"""Queries that run each operator with its default settings, as functions of ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``pages``, ``labels``, ``embeddings`` and ``conversations`` as ``<name>.parquet``.
Where an operator returns text or token ids, its query usually reports a hash of them instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    sha2,
    size,
    struct,
    transform,
    try_sum,
    when,
    zeroifnull,
)

from waitwatch.llm.bpe import tokenizer_path
from waitwatch.llm.exchange import Batches
from waitwatch.llm.line_dedup import dedup_lines
from waitwatch.llm.mixing import assign_cyclic_weights, plan_mix
from waitwatch.llm.neighbours import find_nearest_neighbours
from waitwatch.llm.packing import pack_documents, explode_chunks
from waitwatch.llm.pii import detect_pii
from waitwatch.llm.pii_candidates import BASE_PII_TYPES
from waitwatch.llm.prefix_trie import NODE_KEY, Trie, build_trie
from waitwatch.llm.quality import evaluate_quality
from waitwatch.llm.secret_scan import BASE_RULES, scan_history
from waitwatch.llm.simhash import find_near_duplicate_groups
from waitwatch.llm.substring_dedup import dedup_substrings
from waitwatch.llm.token_counts import count_tokens
from waitwatch.llm.url_filter import ALLOW, BLOCK, StaticRule, classify_urls, mine_rules
from waitwatch.llm.vector_codes import compress_vectors
from waitwatch.llm.words import split_words
from waitwatch.operators.joins import lookup_join
from waitwatch.sources.datasets import dataset_location
from waitwatch.storage import create_workspace

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 2048
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
STATIC_URL_RULES = (
    StaticRule(ALLOW, "com"),
    StaticRule(BLOCK, "example.com", "/en/"),
    StaticRule(ALLOW, "www.example.com", "/en/"),
    StaticRule(BLOCK, "net", "/es/"),
    StaticRule(BLOCK, "net", "/fr/"),
)
_DIGESTS_PER_BATCH = 10_000

# DuckDB equivalent of ``deduplicated_substrings``. It materializes every sliding window, so it only suits small tables.
DEDUPLICATED_SUBSTRINGS_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 50 AS whole
    FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT row_no, place, word, coalesce(whole AND doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN covered USING (row_no)
GROUP BY row_no, doc_id
"""


def _read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(dataset_location(data_dir, name))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the token limit."""
    counts_df = count_tokens(
        _read_table(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    n_bytes = zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
    return counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def _span_report_columns(
    spans_col: str, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Build columns for the per-kind counts and hash of ``base_spans``, and for all spans as ``kind:start:end``."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return [
        *map(count_spans, kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col(spans_col)).alias("spans"),
    ]


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a hash of the base-rule findings.

    The scan starts from an empty ledger.
    """
    kinds = [rule.kind for rule in BASE_RULES]
    base_findings = F.filter("findings", lambda finding: finding["kind"].isin(kinds))
    scanned_df = scan_history(
        _read_table(spark, data_dir), create_workspace(spark, "ledger")
    )
    return scanned_df.select(
        "doc_id", *_span_report_columns("findings", base_findings, kinds)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, robust distance from its language and source cohort, and ``kept`` flag."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    distance = F.round("distance", 4).alias("distance")
    return evaluate_quality(_read_table(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", distance
    )


def build_labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Label URLs for rule mining, using the matching static rule or else the labels of the document id in the path."""
    is_bad = (col("toxic") == 1) | (col("quality") == 0)
    doc_labels_df = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(is_bad).alias("bad")
    )
    path_doc_id = regexp_extract("path", r"/([0-9]++)[^/]*+/?$", 1).try_cast("long")
    urls_df = classify_urls(pages, listed=STATIC_URL_RULES).withColumn(
        "doc_id", path_doc_id
    )
    is_blocked = when(col("rule").isNull(), col("bad")).otherwise(
        col("verdict") == BLOCK
    )
    return lookup_join(urls_df, doc_labels_df, ["doc_id"], "left").select(
        "url", is_blocked.alias("blocked")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and which static or mined rule matched."""
    pages_df = _read_table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = mine_rules(
        build_labelled_urls(pages_df, _read_table(spark, data_dir, "labels"))
    )
    mined_rule = array_join("mined_rule", " ").alias("mined_rule")
    return classify_urls(pages_df, mined_rules, STATIC_URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", mined_rule
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicates of earlier lines removed."""
    return dedup_lines(_read_table(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed_lines", "text"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return find_near_duplicate_groups(_read_table(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in a mix with source weights 1, 2, 3, 1, ..."""
    docs_df = _read_table(spark, data_dir)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan_mix(docs_df, assign_cyclic_weights(docs_df)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed sequences, with a checksum of its token ids."""
    chunks_df = explode_chunks(
        pack_documents(_read_table(spark, data_dir), tokenizer_path(PACKING_TOKENIZER))
    )
    placement_cols = ["sequence_id", "offset", "context", "step_id", "rank"]
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *placement_cols,
    )


def inner_product_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours, among all embeddings, of each embedding whose id is divisible by 20."""
    vectors_df = _read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors_df,
        vectors_df.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        NUM_NEIGHBOURS,
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates of earlier documents' passages, and a hash of the rest."""
    digest = sha2(concat_ws(" ", split_words(col("text"))), 256).alias("kept_sha256")
    return dedup_substrings(_read_table(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", digest
    )


def _hash_ids_per_node(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Compute one SHA-256 per node over its sorted ``ids`` rows, streaming them so they need not fit in memory."""

    def iter_digests() -> Iterator[tuple[int, int, str]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node_key, node_rows in groupby(rows, lambda row: row[:2]):
            sha256 = hashlib.sha256(next(node_rows)[2])
            for *_, ids in node_rows:
                sha256.update(b"," + ids)
            yield *node_key, sha256.hexdigest()

    digests = iter_digests()
    while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(list(zip(*digest_batch)), [*NODE_KEY, "ends_sha256"])


def build_trie_report(trie: Trie) -> DataFrame:
    """Return each trie node with its counts and a hash of the ids of the conversations that end at it."""
    ids = array_join(col("ends").cast("array<string>"), ",").cast("binary").alias("ids")
    sorted_df = (
        trie.endings.repartition(*NODE_KEY)
        .sortWithinPartitions(*NODE_KEY, get("ends", 0))
        .select(*NODE_KEY, ids)
    )
    digests_df = sorted_df.mapInArrow(
        _hash_ids_per_node, "conv_id long, depth long, ends_sha256 string"
    )
    nodes_df = trie.nodes.select(
        *NODE_KEY, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"
    )
    return nodes_df.join(digests_df, NODE_KEY, "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct prefix, how many conversations share it, and the tokens saved by deduplicating its subtree."""
    return build_trie_report(build_trie(_read_table(spark, data_dir, "conversations")))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte code and quantization error, its label's total error and a codebook hash."""
    compression = compress_vectors(
        _read_table(spark, data_dir, "embeddings"), carried=["vec_id", "label"]
    )
    codes_df = compression.codes.withColumn("group", struct("label"))
    label_errors_df = codes_df.groupBy("group").agg(
        try_sum("error").alias("label_error")
    )
    serialized_codebooks = ",".join(map(str, compression.codebooks.ravel().tolist()))
    return lookup_join(codes_df, label_errors_df, ["group"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a hash of the base spans."""
    base_spans = F.filter("spans", lambda span: span["is_base"])
    return detect_pii(_read_table(spark, data_dir)).select(
        "doc_id", *_span_report_columns("spans", base_spans, BASE_PII_TYPES)
    )
