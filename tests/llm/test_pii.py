"""Test PII detection against reference regexes and held-out texts. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute
from tests.llm.corpus import (
    corpus,
    document,
    collect_in_input_order,
    edge_case_documents,
    generate_text,
)
from waitwatch.llm.pii import GIVEN_NAMES, detect_pii, redact_pii, train_span_classifier
from waitwatch.llm.pii_candidates import find_base_spans, propose
from waitwatch.llm.weak_supervision import estimate_reliabilities

FRAGMENTS = [
    *"@@..+- ()_a1é😀\n",
    "b.c",
    "0255.",
    "256.",
    "1.2.3.4",
    "+1 555",
    "0100",
    "4111 1111-",
    "11111111",
    "٣",
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, derandomize=True, max_examples=1500)
def test_base_spans_match_reference_regexes(text):
    assert list(find_base_spans(text)) == brute.personal_data(text)


def test_candidate_search_avoids_quadratic_time_on_adversarial_input():
    units = [
        "a",
        "1",
        "1.",
        "1 ",
        "a@",
        "a@b",
        "+1",
        "+1 (",
        "A",
        "Aa ",
        "[at]",
        "a [at] b",
        "0000.",
        "2001:",
    ]
    units += ["1 rue de ", "Calle de ", "Aastraße "]
    start_time = time.process_time()
    propose(
        pa.array(
            [
                unit * (100_000 // len(unit)) + suffix
                for unit in units
                for suffix in ("", ".1.1.1@x.y")
            ]
        )
    )
    assert time.process_time() - start_time < 20


def test_estimates_labeler_reliabilities_from_agreement_alone():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.65, 0.8, 0.9, 0.7])
    is_correct = rng.random((50_000, 5)) < true_reliabilities
    has_vote = rng.random((50_000, 5)) < 0.6
    votes = rng.choice([-1, 1], (50_000, 1)) * np.where(is_correct, 1, -1) * has_vote
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(
        patterns, counts, np.full(5, 0.8), 50
    ) == pytest.approx(true_reliabilities, abs=0.01)


def planted(number: int) -> tuple[dict, set[tuple]]:
    """Return a document containing one PII value or one hard negative, along with its expected spans."""
    rng = random.Random(number)

    def random_digits(count):
        return "".join(rng.choices("2345678", k=count))

    surname, rare_name, product_name = (
        "".join(rng.choices("bcdfgiou", k=7)).title() for _ in range(3)
    )
    date = f"19{random_digits(2)}-0{random_digits(1)}-1{random_digits(1)}"
    left_context, kind, value, right_context = rng.choice(
        [
            ("to ", "email", f"{surname}@mail.example", ""),
            ("to ", "email", f"{surname.lower()} [at] mail [dot] example", ","),
            (
                "call ",
                "phone",
                f"{random_digits(3)} {random_digits(3)} {random_digits(4)}",
                "",
            ),
            ("or ", "phone", f"({random_digits(3)}) 555-{random_digits(4)}", ""),
            ("account ", "account", random_digits(10), ""),
            ("born on ", "birth_date", date, ""),
            ("at ", "address", f"{random_digits(2)} {surname} Street", ","),
            *[
                (
                    "posted by ",
                    "name",
                    f"{rng.choice(GIVEN_NAMES).title()} {surname}",
                    ", who",
                )
            ]
            * 4,
            ("posted by ", "name", f"{rare_name} {surname}", ", who"),
            ("try our ", None, f"{product_name} {surname}", " today"),
            ("under the ", None, f"{product_name} License", ""),
            ("since ", None, date, ""),
            ("order no. ", None, random_digits(12), ""),
            ("pi is 3.", None, random_digits(12), ""),
        ]
    )
    prefix = f"{generate_text(number, 12)} {left_context}"
    spans = {(number, kind, len(prefix), len(prefix + value))} if kind else set()
    return (
        document(
            number,
            f"{prefix}{value}{right_context} {generate_text(-number, 12).lower()}",
        ),
        spans,
    )


def test_detects_held_out_spans_even_when_labelers_abstain_and_rejects_hard_negatives(
    spark,
):
    classifier = train_span_classifier(
        corpus(spark, [planted(doc_id)[0] for doc_id in range(1500)])
    )
    rows, spans = zip(*map(planted, range(2000, 2500)))
    results = detect_pii(corpus(spark, rows), classifier).collect()
    actual = {(row.doc_id, *span[:3]) for row in results for span in row.spans}
    expected = set().union(*spans)
    assert len(actual & expected) >= 0.99 * max(len(actual), len(expected))
    assert all(
        0.6 <= estimate <= 0.99
        for estimate in classifier.reliabilities("name").values()
    )


def test_detects_street_addresses_in_four_languages_without_false_positives(spark):
    streets = [
        "12 Baker Street",
        "7, rue de la Paix",
        "3 avenue d’Italie",
        "Calle del Prado, 21",
        "Lindenstraße 5a",
    ]
    streets += ["Avenida Santa Clara 4", "Berliner Strasse 110"]
    texts = [
        f"so at {value} and on"
        for value in (*streets, "Chapter 12", "Calle sin fin", "3 rue the day")
    ]
    results = (
        detect_pii(corpus(spark, [document(*row) for row in enumerate(texts)]))
        .orderBy("doc_id")
        .collect()
    )
    spans = [
        [(span.kind, texts[row.doc_id][span.start : span.end]) for span in row.spans]
        for row in results
    ]
    assert spans == [*([("address", street)] for street in streets), [], [], []]


def test_redaction_uses_code_point_offsets_and_preserves_edge_case_rows(spark):
    text = "😀 é mail a.b@c.example, or call +1 (202) 555-0142; Dear Maria Lopez, IBAN GB82 WEST 1234 5698 7654 32."
    masked = "😀 é mail <EMAIL>, or call <PHONE>; Dear <NAME>, IBAN <IBAN>."
    rows = [
        *[document(1, text)] * 2,
        document(1, "10.1.2.3@x.example"),
        document(None, f"{generate_text(0, 30_000)} {text}"),
    ]
    actual = collect_in_input_order(
        redact_pii(corpus(spark, [*rows, *edge_case_documents()]))
    )
    assert [row["text"] for row in actual[:4]] == [
        masked,
        masked,
        "<EMAIL>",
        f"{generate_text(0, 30_000)} {masked}",
    ]
    assert [row["text"] for row in actual[4:]] == [
        row["text"] for row in edge_case_documents()
    ]
