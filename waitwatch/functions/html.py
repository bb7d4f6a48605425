"""Extraction of dropdown options and element text from stored HTML pages.

The pages are rarely well-formed XML, which rules out ``xpath``. The patterns below follow how a
browser tokenizes tags and attributes. They use possessive quantifiers, so a long page cannot overflow
the regex engine's stack.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    trim,
    when,
)

from waitwatch.functions.binding import let
from waitwatch.functions.entities import decode_entities

# Elements that have no content and no end tag.
VOID_ELEMENTS = (
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
)
ASCII_SPACE = r" \t\n\f\r"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

# Exclude "<" from tag and attribute names. Otherwise every stray "<" would rescan to the same distant ">".
_NAME = r"[A-Za-z][^\s/<>]*+"
_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE = (
    r"""[\s/]*+[^\s/<>][^\s/<>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
)
_TAG_END = rf"(?:{_ATTRIBUTE})*+[\s/]*+>"
_ANY_TAG = rf"</?{_NAME}{_TAG_END}"
_LINE_BREAKING_TAG = rf"</?(?i:br|div|p){_NAME_END}{_TAG_END}"
_SAME_TAG_NAME = rf"(?i:\1){_NAME_END}"
_UNNESTED_ELEMENT = (
    rf"\A<(?!(?i:{'|'.join(VOID_ELEMENTS)}){_NAME_END})({_NAME}){_TAG_END}"
    rf"(?:[^<]++|(?!</?{_SAME_TAG_NAME}){_ANY_TAG})*+(?=</{_SAME_TAG_NAME})"
)


def _until_tag_pattern(tag: str) -> str:
    """Build a regex that matches up to the next ``<tag`` or the end of the input."""
    return rf"(?:[^<]++|<(?!(?i:{tag}){_NAME_END}))*+"


def _attribute_match_pattern(name: str, value_pattern: str) -> str:
    """Build a regex for the rest of a start tag whose first attribute called ``name`` matches ``value_pattern``."""
    attribute_prefix = rf"[\s/]*+(?i:{name})\s*+=\s*+"
    return rf"(?:(?!{attribute_prefix}){_ATTRIBUTE})*+{attribute_prefix}(?:{value_pattern}){_TAG_END}"


def strip_comments_and_scripts(html: Column | str) -> Column:
    """Remove comments and scripts from a page. Where they overlap, the one that opens first takes precedence."""
    return regexp_replace(
        html,
        rf"<(?:!--(?s:.*?)(?:-->|\z)|(?i:script){_NAME_END}{_until_tag_pattern('/script')}(?:<[^>]*+>?)?)",
        "",
    )


def _extract_visible_text(markup: Column, whitespace_chars: str) -> Column:
    """Strip tags, decode entities, then collapse and trim ``whitespace_chars``."""
    decoded = decode_entities(regexp_replace(markup, _ANY_TAG, ""))
    return trim(regexp_replace(decoded, f"[{whitespace_chars}]+", " "))


def dropdown(markup: Column, element_id: str) -> Column:
    """Return the inner HTML of the first ``select`` with exactly this id, or an empty string if there is none."""
    escaped_id = re.escape(element_id)
    id_pattern = _attribute_match_pattern(
        "id", rf""""{escaped_id}"|'{escaped_id}'|{escaped_id}(?=[\s>])"""
    )
    return regexp_extract(
        markup,
        rf"<(?i:select){_NAME_END}{id_pattern}({_until_tag_pattern('/?select')})",
        1,
    )


def extract_option_texts(dropdown_content: Column) -> Column:
    """Return the text of every option in document order, including those in an ``optgroup`` or without an end tag."""
    option_pattern = rf"<(?i:option){_NAME_END}{_TAG_END}({_until_tag_pattern('/?option|/?optgroup')})"
    options = regexp_extract_all(dropdown_content, lit(option_pattern))
    return transform(
        options, lambda content: _extract_visible_text(content, ASCII_SPACE)
    )


def drop_placeholder(options: Column) -> Column:
    """Drop the first option, which is a placeholder prompting the user to choose."""
    return F.filter(options, lambda _, index: index > 0)


def _take_until_closing_tag(pieces: Column) -> Column:
    """Slice ``pieces``, HTML fragments that each end with a tag, through the end tag matching the first tag."""

    def count_until_closed(tags: Column) -> Column:
        root_tag = get(tags, 0)

        def track_depth(acc: Column, tag: Column) -> Column:
            depth_delta = (
                when(tag == root_tag, 1)
                .when(tag == concat(lit("/"), root_tag), -1)
                .otherwise(0)
            )
            next_acc = struct(
                (acc["depth"] + depth_delta).alias("depth"),
                (acc["taken"] + 1).alias("taken"),
            )
            return when(acc["depth"] == 0, acc).otherwise(next_acc)

        initial_acc = struct(
            when(root_tag.isin(*VOID_ELEMENTS), 0).otherwise(1).alias("depth"),
            lit(1).alias("taken"),
        )
        return aggregate(F.slice(tags, 2, size(tags)), initial_acc, track_depth)[
            "taken"
        ]

    tags = transform(
        pieces, lambda piece: lower(regexp_extract(piece, rf"<(/?{_NAME})", 1))
    )
    return F.slice(pieces, 1, let(tags, count_until_closed))


def extract_element_text(markup: Column, class_name: str) -> Column:
    """Return the visible text of the first element with this class, or null if there is none.

    The text runs to the matching end tag, allowing for nested elements with the same tag name, or to the
    end of the page if the element is never closed. Line-breaking tags are replaced with a space.
    """
    escaped_class = re.escape(class_name)
    quoted_pattern = "|".join(
        rf"{quote}(?:[^{quote}]*\s)?{escaped_class}(?:\s[^{quote}]*+)?{quote}"
        for quote in "\"'"
    )
    class_pattern = _attribute_match_pattern(
        "class", rf"{quoted_pattern}|{escaped_class}(?=[\s>])"
    )

    def extract_element(remaining_html: Column) -> Column:
        pieces = regexp_extract_all(
            remaining_html, lit(rf"(?s:.*?){_ANY_TAG}|(?s:.++)"), 0
        )
        balanced = array_join(let(pieces, _take_until_closing_tag), "")
        # Fast path: most elements have no nested tag of the same name, so a single regex finds the end tag.
        unnested = get(regexp_extract_all(remaining_html, lit(_UNNESTED_ELEMENT), 0), 0)
        return when(remaining_html != "", coalesce(unnested, balanced))

    element = let(
        regexp_extract(markup, f"<{_NAME}{class_pattern}(?s:.*+)", 0), extract_element
    )
    return _extract_visible_text(
        regexp_replace(element, _LINE_BREAKING_TAG, " "), ASCII_SPACE + NO_BREAK_SPACE
    )
