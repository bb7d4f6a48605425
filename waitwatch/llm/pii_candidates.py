"""Extraction of candidate PII spans and their surrounding context, for classification by ``pii``.

*Base* spans have an unambiguous format and are always treated as PII. The other patterns are deliberately loose. Every
search runs in linear time on any input.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa

BASE_PII_TYPES = ("email", "ip", "card", "phone")
PII_TYPES = (
    *BASE_PII_TYPES,
    "account",
    "iban",
    "national_id",
    "birth_date",
    "address",
    "name",
)
CONTEXT_CHARS = 40
# ``checked`` is the result of checksum or range validation, or null for types that have neither.
CANDIDATE_SCHEMA = (
    "struct<kind: string, start: long, end: long, is_base: boolean, checked: boolean, "
    "value: string, before: string, after: string>"
)
_CANDIDATE_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "is_base": pa.bool_(),
        "checked": pa.bool_(),
    }
    | dict.fromkeys(("value", "before", "after"), pa.string())
)

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_BASE_NUMBER_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_VALID_DIGIT_COUNTS = {"card": range(16, 20), "phone": range(8, 16)}
_NON_DIGIT_PATTERN = re.compile("[^0-9]+")

_CAPITALIZED_WORD = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,30}+"
_NAME_PATTERN = re.compile(
    rf"{_CAPITALIZED_WORD}(?= ({_CAPITALIZED_WORD}(?:-{_CAPITALIZED_WORD})?))"
)
_STREET_NAME = rf"(?: (?:de|del|des|du|la|las|los)){{0,2}} (?:[dl]['’])?{_CAPITALIZED_WORD}(?:[ -]{_CAPITALIZED_WORD})?"
# French, English, Spanish and German street address formats.
_STREET_ADDRESS_PATTERNS = (
    rf"[0-9]{{1,4}},? (?:rue|avenue|boulevard){_STREET_NAME}",
    rf"[0-9]{{1,5}}(?: {_CAPITALIZED_WORD}){{2,4}}",
    rf"(?:Calle|Avenida){_STREET_NAME},? [0-9]{{1,4}}",
    rf"{_CAPITALIZED_WORD}(?: Stra(?:ß|ss)e|(?<=straße)|(?<=strasse)) [0-9]{{1,4}}(?:[a-z]\b)?",
)
_OBFUSCATED_DOMAIN_PATTERN = re.compile(
    r"[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?| dot )[A-Za-z0-9-]++)++"
)
# Order matters: if several patterns match at the same offset, the first takes precedence.
_LOOSE_NUMBER_PATTERNS = {
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
    "ip": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[0-9][0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}){2,7}",
    "birth_date": r"(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./](?:19|20)[0-9]{2}",
    "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "card": r"3[0-9]{3}[ -]?[0-9]{6}[ -]?[0-9]{4,5}",
    "account": r"[0-9]{9,19}|[0-9]{4}(?:[ -][0-9]{4}){2,3}",
    "phone": r"(?:\+[0-9]{1,3} ?)?(?:\([0-9]{2,5}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-]?[0-9]{4}"
    r"|0[0-9](?:[ .][0-9]{2}){4}|0[0-9]{2,4}[ /-][0-9]{3,4} ?[0-9]{3,4}",
    "address": "|".join(_STREET_ADDRESS_PATTERNS),
}
_COMBINED_NUMBER_PATTERN = re.compile(
    "(?=[0-9A-Z(+])(?<![0-9])(?:{})(?![0-9])".format(
        "|".join(f"(?P<{k}>{p})" for k, p in _LOOSE_NUMBER_PATTERNS.items())
    )
)

Span = tuple[str, int, int]


def _passes_luhn(digits: str) -> bool:
    doubled = digits[-2::-2].translate(str.maketrans(string.digits, "0246813579"))
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def _validate_checksum(kind: str, value: str) -> bool | None:
    if kind == "card":
        return _passes_luhn(_NON_DIGIT_PATTERN.sub("", value))
    if kind == "ip" and "." in value:
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    if kind == "iban":
        compact = value.replace(" ", "")
        return (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        )
    return None


def _find_email_spans(
    text: str, domain_pattern: re.Pattern, gap: str = ""
) -> Iterator[Span]:
    """Find email addresses by scanning backwards from the domain, since a forward search is quadratic in word length."""
    cursor = 0
    for domain in domain_pattern.finditer(text):
        prefix = text[cursor : domain.start()].removesuffix(gap)
        start = cursor + len(prefix.rstrip(_LOCAL_PART_CHARS))
        end = cursor + len(prefix)
        if start < end:
            yield "email", start, domain.end()
        cursor = domain.end() if start < end else domain.start()


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches for each base PII type, skipping those that fail validation."""
    yield from _find_email_spans(text, _DOMAIN_PATTERN)
    for kind, pattern in _BASE_NUMBER_PATTERNS.items():
        for match in pattern.finditer(text):
            has_valid_length = (
                kind not in _VALID_DIGIT_COUNTS
                or len(_NON_DIGIT_PATTERN.sub("", match[0]))
                in _VALID_DIGIT_COUNTS[kind]
            )
            if has_valid_length and _validate_checksum(kind, match[0]) is not False:
                yield kind, *match.span()


def _find_loose_spans(text: str) -> Iterator[Span]:
    yield from _find_email_spans(text, _OBFUSCATED_DOMAIN_PATTERN, gap=" ")
    yield from (
        (match.lastgroup, *match.span())
        for match in _COMBINED_NUMBER_PATTERN.finditer(text)
    )
    yield from (
        ("name", match.start(), match.end(1)) for match in _NAME_PATTERN.finditer(text)
    )


def _find_candidates(text: str) -> Iterator[tuple]:
    def build_candidate(kind: str, start: int, end: int, is_base: bool) -> tuple:
        value = text[start:end]
        context = (
            text[max(start - CONTEXT_CHARS, 0) : start],
            text[end : end + CONTEXT_CHARS],
        )
        return (
            kind,
            start,
            end,
            is_base,
            _validate_checksum(kind, value),
            value,
            *context,
        )

    base_mask = bytearray(len(text))
    for kind, start, end in find_base_spans(text):
        base_mask[start:end] = b"\1" * (end - start)
        yield build_candidate(kind, start, end, True)
    for kind, start, end in _find_loose_spans(text):
        if 0 in base_mask[start:end]:
            yield build_candidate(kind, start, end, False)


def propose(texts: pa.Array) -> pa.Array:
    """Return a list of ``CANDIDATE_SCHEMA`` structs per text, omitting loose matches fully covered by base spans."""
    return pa.array(
        [list(_find_candidates(text or "")) for text in texts.to_pylist()],
        pa.list_(_CANDIDATE_ARROW_TYPE),
    )
