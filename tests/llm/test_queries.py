"""Test each built-in corpus query's schema and output: against brute force on typical and edge-case rows, and on empty tables."""

from __future__ import annotations

import random
import string
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.corpus import document, edge_case_documents
from tests.llm.test_tokens import reference_token_ids
from tests.llm.test_url_filter import URL_CASES
from waitwatch.llm import queries
from waitwatch.llm.url_filter import classify_urls, mine_rules

SPANS_SCHEMA = "base_sha256 string, spans string"
EXPECTED_SCHEMAS = {
    "token_counts": "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    "secret_findings": f"doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, {SPANS_SCHEMA}",
    "quality_verdicts": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean",
    "url_verdicts": "page_id bigint, host string, path string, rule string, verdict string",
    "deduplicated_lines": "doc_id bigint, n_lines bigint, n_removed_lines bigint, text string",
    "simhash_components": "doc_id bigint, fingerprint string, component_id bigint",
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "packed_pieces": "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint",
    "inner_product_neighbours": "query_id bigint, rank int, vec_id bigint, score double",
    "deduplicated_substrings": "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    "conversation_trie": "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_tokens bigint, ends_sha256 string",
    "vector_codes": "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string",
    "personal_data": f"doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, {SPANS_SCHEMA}",
}


@pytest.fixture(scope="module")
def tables(small_dir) -> dict[str, pa.Table]:
    """Return the small tables with edge-case rows added. All credentials and personal data in them are fake."""
    texts = [
        *(row["text"] for row in edge_case_documents()),
        *(" a" * n_tokens for n_tokens in (2048, 2049)),
        "".join(random.Random(0).choices(string.ascii_lowercase, k=20_000)),
        f"é Token = 'abcdef' AKIA{'Q' * 16} {'0f' * 12} x@y.example 10.0.0.1 4111 1111 1111 1111 or +1 202 555 0142",
    ]
    extra_rows = {
        "documents": [
            document(10_000 + i, text, None, None) for i, text in enumerate(texts)
        ],
        "pages": [
            {"page_id": 10_000 + i, "url": url} for i, url in enumerate(URL_CASES)
        ],
        "embeddings": [{"vec_id": 10_000}, {"vec_id": 10_001, "embedding": [0.1] * 64}],
        "conversations": [{"conv_id": 10_000 + i} for i in range(2)],
        "labels": [],
    }
    base_tables = {
        name: pq.read_table(f"{small_dir}/{name}.parquet") for name in extra_rows
    }
    combined = {
        name: pa.Table.from_pylist(table.to_pylist() + extra_rows[name], table.schema)
        for name, table in base_tables.items()
    }
    return {
        name: table.sort_by(table.schema.names[0]) for name, table in combined.items()
    }


def run_queries_concurrently(spark, data_dir, tables):
    """Run all queries on the tables, each in its own session because some temporarily change the session config."""

    def run_query(name):
        result_df = getattr(queries, name)(spark.newSession(), str(data_dir))
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(
            EXPECTED_SCHEMAS[name]
        )
        return result_df.toArrow().to_pylist()

    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED_SCHEMAS}


@pytest.fixture(scope="module")
def results(spark, tables, tmp_path_factory):
    return run_queries_concurrently(spark, tmp_path_factory.mktemp("corpus"), tables)


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in tables["documents"].to_pylist()}


def assert_columns_match(future, expected):
    assert_same_rows(
        [{column: row[column] for column in expected[0]} for row in future.result()],
        expected,
    )


def test_empty_tables_return_no_rows(spark, tables, tmp_path):
    futures = run_queries_concurrently(
        spark, tmp_path, {name: table[:0] for name, table in tables.items()}
    )
    assert {name: future.result() for name, future in futures.items()} == dict.fromkeys(
        EXPECTED_SCHEMAS, []
    )


def test_token_counts(results, texts):
    counts = {
        doc_id: len(reference_token_ids(queries.COUNTING_TOKENIZER, text))
        for doc_id, text in texts.items()
    }
    assert {2048, 2049} <= set(counts.values())
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len((texts[doc_id] or "").encode()),
            "n_tokens": n,
            "over_limit": n > 2048,
        }
        for doc_id, n in counts.items()
    ]
    assert_columns_match(results["token_counts"], expected)


@pytest.mark.parametrize(
    ("name", "find"),
    [("secret_findings", brute.secrets), ("personal_data", brute.personal_data)],
)
def test_span_reports(results, texts, name, find):
    rows = results[name].result()
    assert sorted(row["doc_id"] for row in rows) == list(texts)
    for row in rows:
        spans = find(texts[row["doc_id"]])
        expected_spans = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == brute.sha256(expected_spans)
        assert [
            span for span in row["spans"].split(",") if span in expected_spans
        ] == expected_spans
        counts = Counter(
            {
                column[2:]: count
                for column, count in row.items()
                if column.startswith("n_")
            }
        )
        assert counts == Counter(kind for kind, _, _ in spans)


def test_quality_verdicts(results, texts):
    expected = [
        {"doc_id": doc_id, **brute.text_statistics(text)}
        for doc_id, text in texts.items()
    ]
    for row in expected:
        row["base_failed"] = (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
    assert_columns_match(results["quality_verdicts"], expected)
    verdicts = {
        (row["base_failed"], row["kept"])
        for row in results["quality_verdicts"].result()
    }
    assert verdicts == {(True, False), (False, False), (False, True)}


def test_url_verdicts(results, tables):
    rows = {row["page_id"]: row for row in results["url_verdicts"].result()}
    assert len(rows) == len(tables["pages"])
    for page_id, (host, path, rule, verdict) in enumerate(URL_CASES.values(), 10_000):
        assert (
            rows[page_id]["host"],
            rows[page_id]["path"],
            rows[page_id]["rule"],
        ) == (host, path, rule)
        assert rule is None or rows[page_id]["verdict"] == verdict
    assert all(
        (row["verdict"] == "block") == bool(row["mined_rule"])
        for row in rows.values()
        if row["rule"] is None
    )


def test_url_labels_use_static_rules_then_fall_back_to_document_labels(spark):
    expected = {
        "x://a.net/es/1": True,
        "x://a.com/2": False,
        "x://a.org/1": False,
        "x://a.org/2.html": True,
    }
    expected |= {"x://a.org/3/": True, "x://a.org/4": None, None: None}
    pages_df = spark.createDataFrame([(url,) for url in expected], "url string")
    labels_df = spark.createDataFrame(
        [(1, 1, 0), (2, 0, 0), (3, 1, 1)], "doc_id long, quality int, toxic int"
    )
    assert dict(queries.build_labelled_urls(pages_df, labels_df).collect()) == expected


def test_mined_rules_have_high_precision_on_held_out_pages(spark, large_dir):
    pages_df, labels_df = (
        spark.read.parquet(f"{large_dir}/{name}.parquet")
        for name in ("pages", "labels")
    )
    train_df, held_out_df = (
        queries.build_labelled_urls(
            pages_df.filter(f"page_id % 2 = {parity}"), labels_df
        )
        for parity in (0, 1)
    )
    blocked_rows = (
        classify_urls(held_out_df.dropna(), mine_rules(train_df))
        .filter("verdict = 'block'")
        .collect()
    )
    assert (
        len(blocked_rows) > 100
        and np.mean([row.blocked for row in blocked_rows]) >= 0.9
    )


def test_deduplicated_lines(results, texts):
    deduped_texts = brute.remove_near_duplicate_lines(list(texts.values()), 80)
    assert_columns_match(
        results["deduplicated_lines"],
        [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in zip(texts, deduped_texts)
        ],
    )


def test_simhash_components(results, texts):
    doc_ids = list(texts)
    fingerprints = [brute.simhash(text) for text in texts.values()]
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": doc_ids[root],
        }
        for doc_id, fingerprint, root in zip(
            doc_ids, fingerprints, brute.connected_components(fingerprints, 4)
        )
    ]
    assert_columns_match(results["simhash_components"], expected)


def test_source_mix(results, tables, texts):
    sizes = [
        {"doc_id": doc_id, "size": len(brute.words(text))}
        for doc_id, text in texts.items()
    ]
    assert_columns_match(results["source_mix"], sizes)
    source_by_id = dict(zip(texts, tables["documents"]["source"].to_pylist()))
    rows_by_source = {}
    for row in results["source_mix"].result():
        assert row["taken"] in {copies * row["size"] for copies in range(4)}
        rows_by_source.setdefault(source_by_id[row["doc_id"]], []).append(row)
    assert sum(rows[0]["target"] for rows in rows_by_source.values()) == pytest.approx(
        sum(row["size"] for row in sizes)
    )
    for rows in rows_by_source.values():
        assert rows[0]["source_size"] == sum(row["size"] for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - rows[0]["target"])
            <= 1 + max(row["size"] for row in rows) / 2
        )


def test_packed_pieces(results, texts):
    tokens_by_id = {
        doc_id: np.array(
            [*reference_token_ids(queries.PACKING_TOKENIZER, text), 0], "<u4"
        )
        for doc_id, text in texts.items()
    }
    packed_counts = Counter()
    for chunk in sorted(
        results["packed_pieces"].result(), key=lambda chunk: chunk["start"]
    ):
        token_ids, start = tokens_by_id[chunk["doc_id"]], packed_counts[chunk["doc_id"]]
        checksum = zlib.crc32(token_ids[start : start + chunk["length"]])
        assert (chunk["start"], chunk["ids_crc32"], chunk["doc_tokens"]) == (
            start,
            checksum,
            len(token_ids),
        )
        assert chunk["offset"] + chunk["length"] <= 1024
        packed_counts[chunk["doc_id"]] += chunk["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_id.items()
    }


def test_inner_product_neighbours(results, tables):
    valid_rows = [row for row in tables["embeddings"].to_pylist() if row["embedding"]]
    vec_ids = [row["vec_id"] for row in valid_rows]
    vectors = np.array([row["embedding"] for row in valid_rows])
    scores = {
        query_id: dict(zip(vec_ids, vectors @ vector))
        for query_id, vector in zip(vec_ids, vectors)
        if query_id % 20 == 0
    }
    rows = sorted(
        results["inner_product_neighbours"].result(),
        key=lambda row: (row["query_id"], -row["score"]),
    )
    assert [(row["query_id"], row["rank"]) for row in rows] == [
        (query_id, rank) for query_id in scores for rank in range(1, 21)
    ]
    assert [row["score"] for row in rows] == pytest.approx(
        [scores[row["query_id"]][row["vec_id"]] for row in rows]
    )
    exact_top_k = {
        query_id: sorted(query_scores.keys() - {query_id}, key=query_scores.get)[-20:]
        for query_id, query_scores in scores.items()
    }
    assert (
        np.mean([row["vec_id"] in exact_top_k[row["query_id"]] for row in rows]) >= 0.9
    )


def test_deduplicated_substrings(results, texts):
    deduped_words = brute.remove_duplicate_spans(list(texts.items()), 50)
    expected = [
        {"doc_id": doc_id, "kept_sha256": brute.sha256([" ".join(words)])}
        for doc_id, words in zip(texts, deduped_words)
    ]
    assert_columns_match(results["deduplicated_substrings"], expected)


def test_conversation_trie(results, tables):
    conversations = {}
    for row in tables["conversations"].sort_by("turn").to_pylist():
        conversations.setdefault(row["conv_id"], []).append(
            (row["role"] or "", row["text"] or "")
        )
    assert_columns_match(results["conversation_trie"], brute.trie_nodes(conversations))


def test_vector_codes(results, tables):
    valid_rows = [row for row in tables["embeddings"].to_pylist() if row["embedding"]]
    codes, errors, codebook_values = brute.product_quantize(
        [row["embedding"] for row in valid_rows], 256, 4
    )
    error_by_label = Counter()
    digest = brute.sha256(codebook_values)
    for row, error in zip(valid_rows, errors):
        error_by_label[row["label"]] += error
    expected = [
        {
            "vec_id": row["vec_id"],
            "code": code.hex(),
            "error": error,
            "label_error": error_by_label[row["label"]],
        }
        for row, code, error in zip(valid_rows, codes, errors)
    ]
    assert_columns_match(
        results["vector_codes"],
        [row | {"codebooks_sha256": digest} for row in expected],
    )
