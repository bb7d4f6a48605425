"""PII detection and redaction using a span classifier trained on the corpus itself.

Regexes generate candidate spans (see ``pii_candidates``). Regex, gazetteer and context labeling functions vote on each
one, and ``weak_supervision`` trains a classifier from the votes. Only the spans and their context are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    try_element_at,
    when,
)

from waitwatch.llm.corpus import (
    join_on_doc_key,
    unpack_documents,
    document_key,
    with_document_key,
)
from waitwatch.llm.pii_candidates import CANDIDATE_SCHEMA, PII_TYPES, propose
from waitwatch.llm.weak_supervision import (
    Classifier,
    LabelingFunction,
    TrainingConfig,
    train,
)
from waitwatch.llm.words import SMALL_BATCH_CONF, apply_text_udf
from waitwatch.operators.joins import lookup_join
from waitwatch.session import changed_settings
from waitwatch.storage import stage

# Formats specific enough to make a loose match credible without other evidence.
STRICT_PATTERNS = {
    "email": r"[\[(]at[\])]",
    "ip": r"^[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{1,4}){7}$|^2[0-9A-Fa-f]{3}:.*::",
    "phone": r"^\+|^\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}$|^[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}$",
    "account": r"^[0-9]{16,19}$|^[0-9]{4}([ -])(?:[0-9]{4}\1){2}[0-9]{4}$",
    "national_id": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
}
# Dummy values common in documentation and templates: a repeated digit, sequential digits, a repeated word, a list of years.
PLACEHOLDER_PATTERN = r"^\D*+(\d)(?:\D*+\1)++$|^0?123\D?4\D?5\D?6\D?78|^(\p{L}++) \2$|^(?:(?:19|20)\d\d[ -]?){3,4}$"

# Gazetteers: common given names, street types, and capitalized words that are not part of a person's name.
GIVEN_NAMES = """
    ahmed alejandro alice amelia andreas angela antoine antonio barbara brigitte camille carlos carmen catherine
    charles charlotte christopher claudia daniel david dolores elizabeth emily emma fatima francisco françois george
    guillaume hannah heinrich isabel jacques james javier jennifer jessica john jorge josé joseph juan julia jürgen
    karl katharina klaus laura linda lucía lukas manuel margaret maria marie mary matthew michael miguel mohammed
    monika nathalie nicolas olivia pablo patricia paul pedro peter philippe pierre priya richard robert sabine sarah
    sophie stefan susan sylvie thomas ursula william wolfgang yuki
""".split()
STREET_WORDS = "avenida avenue boulevard calle court drive lane place road rue square strasse straße street way".split()
STREET_SUFFIX_PATTERN = "stra(?:ß|ss)e "
NON_PERSON_WORDS = """
    agreement airport association bank center church city college company conditions contact corporation county dear
    department foundation group hello hospital hotel inc institute library license limited ltd museum office park
    policy press public school service society software station terms the university version
""".split()
# Issuer prefixes of the major card networks.
CARD_ISSUER_PATTERN = r"^(?:4|5[1-5]|2[2-7]|3[04678]|6011|65)"

# Keywords that precede each PII type in English, German, French and Spanish, and keywords that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "contact correo courriel email kontakt mail write",
    "ip": "client host ip login server",
    "card": "amex card carte karte kreditkarte mastercard tarjeta visa",
    "phone": "call fax handy mobile móvil phone portable tel telefon telephone teléfono téléphone",
    "account": "account acct card carte compte cuenta karte konto passport tarjeta",
    "iban": "account compte cuenta iban konto transfer",
    "national_id": "security social ssn taxpayer",
    "birth_date": "birth birthday born dob geboren geburtsdatum nacida nacido nacimiento naissance né née",
    "address": "address adresse dirección habite lives living resides vive wohnt",
    "name": "cher dear dr frau herr madame monsieur mr mrs ms name named prof señor señora signed",
}
NEGATIVE_KEYWORDS = """
    artikel bestellung build commande factura facture invoice isbn item order part pedido published rechnung release
    serial sku ticket timestamp tracking version
""".split()
CONTEXT_WORDS = 3


def _words(text: str) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}++"), 0)


def _word_shape(text: Column | str) -> Column:
    """Replace each digit with ``9``, each uppercase run with ``A`` and each lowercase run with ``a``."""
    return regexp_replace(
        regexp_replace(regexp_replace(text, "[0-9]", "9"), r"\p{Lu}++", "A"),
        r"\p{Ll}++",
        "a",
    )


def _contains_any(words: Column, keywords: list[str]) -> Column:
    return arrays_overlap(words, split(lit(" ".join(keywords)), " "))


def _dispatch_by_kind(conditions: Mapping[str, Column]) -> Column:
    return coalesce(
        *(
            when(col("kind") == kind, condition)
            for kind, condition in conditions.items()
        )
    )


def labelers() -> list[LabelingFunction]:
    """Return the labeling functions: four format checks, two gazetteer lookups and two checks of the preceding words."""
    value = col("value")
    span_words = _words("value")
    words_before = F.slice(reverse(_words("before")), 1, CONTEXT_WORDS)
    is_strict = col("is_base") | _dispatch_by_kind(
        {kind: value.rlike(pattern) for kind, pattern in STRICT_PATTERNS.items()}
    )
    is_embedded = col("before").rlike(r"(?:[\p{L}\d_]|\d[.,])\z") | col("after").rlike(
        r"^(?:[\p{L}\d_]|[.,]\d)"
    )
    gazetteer_matches = {
        "name": _contains_any(F.slice(span_words, 1, 1), GIVEN_NAMES),
        "address": _contains_any(span_words, STREET_WORDS)
        | value.rlike(STREET_SUFFIX_PATTERN),
        "card": value.rlike(CARD_ISSUER_PATTERN),
    }
    is_non_person = _dispatch_by_kind(
        {"name": _contains_any(span_words, NON_PERSON_WORDS + STREET_WORDS)}
    )
    has_keyword = _dispatch_by_kind(
        {
            kind: _contains_any(words_before, keywords.split())
            for kind, keywords in CONTEXT_KEYWORDS.items()
        }
    )
    return [
        LabelingFunction("strict_form", when(is_strict, True), 0.8),
        LabelingFunction("check_digits", col("checked"), 0.9),
        LabelingFunction(
            "placeholder", when(value.rlike(PLACEHOLDER_PATTERN), False), 0.98
        ),
        LabelingFunction("part_of_token", when(is_embedded, False), 0.98),
        LabelingFunction(
            "listed_word", when(_dispatch_by_kind(gazetteer_matches), True), 0.8
        ),
        LabelingFunction("impersonal_word", when(is_non_person, False), 0.95),
        LabelingFunction("cue", when(has_keyword, True), 0.9),
        LabelingFunction(
            "counter_cue",
            when(_contains_any(words_before, NEGATIVE_KEYWORDS), False),
            0.95,
        ),
    ]


def span_features() -> dict[str, Column]:
    """Return the classifier features: a span's shape, its first and last words, and adjacent words and character shapes."""
    span_words = _words("value")
    words_before = reverse(_words("before"))
    words_after = _words("after")
    return {
        "shape": _word_shape("value"),
        "first word": get(span_words, 0),
        "last word": try_element_at(span_words, lit(-1)),
        "signs before": right(_word_shape("before"), lit(2)),
        "signs after": left(_word_shape("after"), lit(2)),
        **{f"word {offset} before": get(words_before, offset) for offset in range(2)},
        **{f"word {offset} after": get(words_after, offset) for offset in range(2)},
    }


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Return ``doc_key`` and ``candidates`` for each row. This is the only scan of the text."""
    candidates = apply_text_udf(propose, f"array<{CANDIDATE_SCHEMA}>", col("text"))
    with changed_settings(docs.sparkSession, SMALL_BATCH_CONF):
        return stage(docs.select(document_key(), candidates.alias("candidates")))


def _fit_classifier(candidates_df: DataFrame, config: TrainingConfig) -> Classifier:
    return train(
        candidates_df.select(inline("candidates")).drop("start", "end"),
        labelers(),
        span_features(),
        config,
    )


def train_span_classifier(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train the classifier that ``detect_pii`` would fit on ``docs``, for reuse on other documents."""
    return _fit_classifier(_extract_candidates(docs), config)


def detect_pii(
    docs: DataFrame, classifier: Classifier | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``doc_key`` and ``spans`` for each row, with spans sorted in ``PII_TYPES`` order, then by start.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, an ``is_base`` flag and a
    ``probability``. Base spans are always kept; other spans need a probability strictly above ``threshold``. Spans may
    overlap. If no ``classifier`` is given, one is trained on ``docs``.

    Texts are never truncated, and null or empty texts have no spans. Duplicate rows get the same result and count
    once in training. The id may be null or non-unique; neither it nor any extra column affects detection. Empty input
    returns no rows.
    """
    candidates_df = _extract_candidates(docs)
    probability = (
        classifier or _fit_classifier(candidates_df, TrainingConfig())
    ).probability()
    scored = stage(
        candidates_df.select("doc_key", inline("candidates")).select(
            "doc_key",
            struct(
                "kind", "start", "end", "is_base", probability.alias("probability")
            ).alias("span"),
        )
    )
    accepted = scored.filter(
        col("span.is_base") | (col("span.probability") > threshold)
    ).distinct()
    ranked_span = struct(array_position(lit(list(PII_TYPES)), col("span.kind")), "span")
    spans_by_doc = accepted.groupBy("doc_key").agg(
        sort_array(collect_list(ranked_span))["span"].alias("spans")
    )
    joined = lookup_join(
        candidates_df.select("doc_key"), spans_by_doc, ["doc_key"], "left"
    )
    return joined.select(
        "doc_key.doc_id", "doc_key", coalesce("spans", array()).alias("spans")
    )


def _mask_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def redact_pii(
    docs: DataFrame, classifier: Classifier | None = None, threshold: float = 0.5
) -> DataFrame:
    """Replace each span found by ``detect_pii`` with a placeholder for its type, such as ``<EMAIL>``.

    Overlapping spans are merged and take the type of the first. Null text stays null, and all other columns are preserved.
    """

    def mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    detections = detect_pii(docs, classifier, threshold).filter(size("spans") > 0)
    docs_with_spans = join_on_doc_key(
        with_document_key(docs),
        stage(detections.select("doc_key", "spans").dropDuplicates(["doc_key"])),
    )
    return unpack_documents(
        docs_with_spans,
        {"text": apply_text_udf(mask_batch, "string", col("doc.text"), col("spans"))},
    )
