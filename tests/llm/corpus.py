"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from waitwatch.llm.arrays import mix64
from waitwatch.llm.words import WordBatch

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "row": pa.int64(),
}
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "doc doc_key tag lines kept size host tokens found cut copies words partition _digest a.b".split()

_SYLLABLES = "ka lo mi ter an sou é ri pen ul da vo".split()


def generate_text(seed: int, n_words: int, line: int = 20) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line]).capitalize() + "."
        for start in range(0, n_words, line)
    )


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def edge_case_documents() -> list[dict]:
    """Return rows with nulls in every column, empty and very long texts, a duplicate row and two texts with one id."""
    return [
        document(-7, generate_text(900, 70), None, None),
        document(9001, None),
        document(9002, ""),
        document(9003, " \t\r\n\x0b\x0c\n"),
        document(9004, "a\u00a0b\u2003c 😀 İ\x00\x1c é\n\n a\u00a0b\u2003c"),
        *[document(9005, generate_text(901, 80))] * 2,
        document(9006, generate_text(902, 60)),
        document(9006, generate_text(903, 60)),
        document(9007, generate_text(904, 60_000, line=30_000)),
        document(9008, "z" * 200_000),
        document(1 << 62, generate_text(900, 70)),
        document(None, generate_text(900, 70)),
        document(None, None, None, None),
    ]


def corpus(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame from ``rows``, adding a ``row`` index and all ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [row | {"row": index} for index, row in enumerate(rows)], pa.schema(COLUMNS)
    )
    return spark.createDataFrame(table).select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_in_input_order(df: DataFrame) -> list[dict]:
    """Collect the rows in input order and assert that ``CONFLICTING_COLUMNS`` passed through unchanged."""
    rows = sorted(df.toArrow().to_pylist(), key=lambda row: row["row"])
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def force_hash_collisions(monkeypatch: pytest.MonkeyPatch) -> None:
    """Patch ``WordBatch.hashes`` so that all words of the same length collide under seed 0."""
    original_hashes = WordBatch.hashes

    def colliding_hashes(words: WordBatch, seed: int = 0) -> np.ndarray:
        return (
            original_hashes(words, seed) if seed else mix64(words.ends - words.starts)
        )

    monkeypatch.setattr(WordBatch, "hashes", colliding_hashes)
