"""Test the pipeline stage by stage on synthetic and edge-case rows, end to end on empty input, and after a failure."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import assert_true, col, length

from corpus_pipeline import STAGES, build_corpus, run
from tests.llm import brute
from tests.llm.corpus import (
    corpus,
    document,
    collect_in_input_order,
    edge_case_documents,
    generate_text,
)
from waitwatch.storage import stage


def test_each_stage_takes_effect_and_preserves_clean_documents(spark):
    clean_docs = [
        document(i, generate_text(i, 100 + i), source=f"site {i % 2}")
        for i in range(60)
    ]
    uppercase_doc = document(100, generate_text(100, 100).upper())
    dup_line_doc = document(101, generate_text(101, 100) + "\n" + generate_text(3, 20))
    near_dup_doc = document(102, clean_docs[5]["text"].replace("\n", " "))
    mostly_dup_doc = document(
        103, generate_text(103, 40) + "\n" + generate_text(7, 100)
    )
    docs = corpus(
        spark,
        [
            *clean_docs,
            uppercase_doc,
            dup_line_doc,
            near_dup_doc,
            mostly_dup_doc,
            *edge_case_documents(),
        ],
    )
    docs = docs.withColumn("n_chars", length("text").cast("long"))

    input_columns, stage_outputs = docs.columns, []
    for _, stage_fn in STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, "unused"))
        assert docs.columns == input_columns
        stage_outputs.append(collect_in_input_order(docs))
    filtered, line_deduped, near_deduped, mixed = (
        Counter(row["doc_id"] for row in rows) for rows in stage_outputs
    )

    assert not filtered.keys() & {100, 9001, 9002, 9003, 9008}
    assert line_deduped + Counter([103]) == filtered and filtered[9005] == 2
    assert [row["text"] for row in stage_outputs[1] if row["doc_id"] == 101] == [
        generate_text(101, 100)
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in stage_outputs[1])
    assert near_deduped.keys() >= set(range(60)) and (
        line_deduped[102],
        near_deduped[102],
        near_deduped[9005],
    ) == (1, 0, 1)
    assert (
        mixed.keys() <= near_deduped.keys()
        and max(mixed[doc_id] for doc_id in range(60)) == 3
    )
    assert all(brute.words(row["text"]) for row in stage_outputs[3])
    chunks = STAGES[-1][1](spark, docs, "unused").collect()
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == mixed


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert not run(spark, str(tmp_path)).collect()


def test_failed_build_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    spark.range(4).write.parquet(str(tmp_path / "documents.parquet"))
    calls = []

    def doubling(spark, docs, sf_dir):
        calls.append("doubling")
        return docs.withColumn("id", 2 * col("id"))

    def failing_once(spark, docs, sf_dir):
        calls.append("failing_once")
        return docs.filter(
            assert_true(col("id") < 3 * len(calls), "stopped on purpose").isNull()
        )

    monkeypatch.setattr(
        "corpus_pipeline.STAGES", [("first", doubling), ("second", failing_once)]
    )
    dirs = str(tmp_path), str(tmp_path / "built")
    with pytest.raises(Exception, match="stopped on purpose"):
        build_corpus(spark, *dirs)
    stage_paths = build_corpus(spark, *dirs)
    assert sorted(
        row.id for row in spark.read.parquet(stage_paths["second"]).collect()
    ) == [0, 2, 4, 6]
    assert build_corpus(spark, *dirs) == stage_paths
    assert calls == ["doubling", "failing_once", "failing_once"]
