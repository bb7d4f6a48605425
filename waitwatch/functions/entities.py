"""HTML character entity decoding."""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    char,
    coalesce,
    conv,
    from_json,
    length,
    lit,
    lpad,
    ltrim,
    regexp_extract_all,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from waitwatch.functions.binding import let

_ENTITY = r"&(?:#[0-9]++|#[xX][0-9A-Fa-f]++|[A-Za-z][A-Za-z0-9]*+);"

# All named HTML entities. Spark map lookups are linear scans, so low code points come first.
_NAMED_ENTITIES = json.dumps(
    {
        f"&{name}": text
        for name, text in sorted(html5.items(), key=lambda item: item[1])
        if name.endswith(";")
    }
)
_BYTE_ORDER_MARK = 0xFEFF << 32
# Browsers decode the numeric entities 128 to 159 as Windows-1252 rather than as control characters.
_CONTROL_CHARACTERS = "".join(map(chr, range(128, 160)))
_CP1252_CHARACTERS = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)


def _code_point_to_char(code_point: Column) -> Column:
    """Convert a code point to its character, or to the replacement character (U+FFFD) if it is invalid.

    Spark's ``char`` only supports values up to 255, so non-ASCII characters are decoded from their UTF-32 bytes.
    """
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    big_endian_hex = lpad(
        F.hex(when(is_valid, code_point).otherwise(0xFFFD) + _BYTE_ORDER_MARK), 16, "0"
    )
    decoded = translate(
        F.decode(unhex(big_endian_hex), "UTF-32"),
        _CONTROL_CHARACTERS,
        _CP1252_CHARACTERS,
    )
    return when(code_point.between(1, 127), char(code_point)).otherwise(decoded)


def _decode_entity(piece: Column) -> Column:
    """Decode ``piece`` if it is an entity; otherwise return it unchanged."""
    digits = ltrim(btrim(piece, lit("&#xX;")), lit("0"))
    decimal_digits = when(piece.rlike("^&#[xX]"), conv(digits, 16, 10)).otherwise(
        digits
    )
    code_point = when(length(digits) <= 8, decimal_digits.try_cast("long"))
    named_entity_value = try_element_at(
        from_json(lit(_NAMED_ENTITIES), "map<string,string>"), piece
    )
    return (
        when(~piece.startswith("&") | (piece == "&"), piece)
        .when(piece.startswith("&#"), let(code_point, _code_point_to_char))
        .otherwise(coalesce(named_entity_value, piece))
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric entities once, so ``&amp;lt;`` becomes ``&lt;``. Unknown entities are left as is."""

    def decode(encoded: Column) -> Column:
        tokens = regexp_extract_all(encoded, lit(f"[^&]++|{_ENTITY}|&"), 0)
        return when(
            encoded.contains("&"), array_join(transform(tokens, _decode_entity), "")
        ).otherwise(encoded)

    return let(text, decode)
