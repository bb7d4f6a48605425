"""Test secret scanning and the incremental scan ledger. All credentials in this file are fake."""

from __future__ import annotations

from dataclasses import replace

from tests.llm import brute
from tests.llm.corpus import (
    corpus,
    document,
    collect_in_input_order,
    edge_case_documents,
)
from waitwatch.llm.secret_scan import BASE_RULES, read_ledger, scan_history

ACCESS = "AKIA" + "MADEUP01" * 2
HEX = "0123456789abcdef" * 2
TEXTS = [
    f"😀 é PassWord = '{HEX}' and {ACCESS}{ACCESS}",
    "token=token = abcdefgh",
    'secret:12345 secret:123456 apikey"=x.y-z_1 to\u212aen=abcdefgh token=\tabcdefgh',
    f"{ACCESS[:-1]} {HEX[:23]} {HEX[:24]} AKIA{'1' * 24}",
    f"{HEX}\n" * 3000,
]


def spans(row: dict) -> list[tuple]:
    return [tuple(finding.values()) for finding in row["findings"]]


def test_findings_match_reference_regexes(spark, tmp_path):
    rows = [
        *(document(doc_id, text) for doc_id, text in enumerate(TEXTS * 2)),
        *edge_case_documents(),
    ]
    extra_formats_doc = document(
        1,
        "x://me:made-up@host -----BEGIN RSA PRIVATE KEY----- eyJmadeup01.eyJmadeup02.madeup03",
    )
    *scanned_rows, extra_formats_row = collect_in_input_order(
        scan_history(corpus(spark, [*rows, extra_formats_doc]), str(tmp_path))
    )
    assert [spans(row) for row in scanned_rows] == [
        brute.secrets(row["text"]) for row in rows
    ]
    assert spans(extra_formats_row) == [
        ("url_password", 1, 15),
        ("private_key", 20, 51),
        ("web_token", 52, 84),
    ]


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    def scan(versions, rules):
        history_df = spark.createDataFrame(
            versions, "path string, revision int, text string"
        )
        rows = scan_history(history_df, str(tmp_path), rules).collect()
        return {
            (row.path, row.revision): [finding.kind for finding in row.findings]
            for row in rows
        }

    versions = [("a", 1, ACCESS), ("a", 2, "clean"), ("b", 1, HEX[:20])]
    assert scan(versions, BASE_RULES) == {
        ("a", 1): ["access"],
        ("a", 2): [],
        ("b", 1): [],
    }
    updated_rules = (*BASE_RULES[:2], replace(BASE_RULES[2], pattern="[0-9a-f]{20,}"))
    actual = scan([*versions, ("moved", 3, ACCESS), ("b", 3, "new")], updated_rules)
    assert actual == {
        ("a", 1): ["access"],
        ("a", 2): [],
        ("b", 1): ["hex"],
        ("moved", 3): ["access"],
        ("b", 3): [],
    }
    assert sorted(
        len(row.rules) for row in read_ledger(spark, str(tmp_path)).collect()
    ) == [1, 1, 1, 3, 3, 3, 3]


def test_empty_history_returns_no_findings(spark, tmp_path):
    assert not scan_history(corpus(spark, []), str(tmp_path)).collect()
