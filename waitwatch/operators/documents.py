"""Parse JSON text and convert between nested documents and flat tables."""

from __future__ import annotations

import secrets
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from waitwatch.functions.binding import let
from waitwatch.functions.json_values import get_json_value

# Randomly generated per process so that it cannot collide with input data.
_END_SENTINEL = secrets.token_hex(12)


def with_json_fields(df: DataFrame, text: Column | str, **paths: str) -> DataFrame:
    """Parse ``text`` once and add a column for each named JSON path. All are null if the text is malformed.

    This works around two quirks of Spark's JSON parser. It ignores any content after the first value,
    so the text is parsed as the first element of an array whose second element must be a random sentinel.
    It also rejects duplicate keys, so the session is configured to allow them and keep the last value.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    validated = let(
        wrapped,
        lambda parsed: when(
            try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL, parsed
        ),
    )
    field_cols = {
        name: get_json_value("_marked", path.replace("$", "$[0]", 1))
        for name, path in paths.items()
    }
    return df.withColumn("_marked", validated).withColumns(field_cols).drop("_marked")


def with_json_object(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Add ``output_col`` with the parsed ``text``, or null if it is not a well-formed JSON object."""
    return with_json_fields(
        df, when(text.rlike(r"\A[ \t\n\r]*+\{"), text), **{output_col: "$"}
    )


def _leaves(
    schema: StructType, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaves(field.dataType, (*prefix, field.name))
        else:
            yield (*prefix, field.name)


def flatten(documents: DataFrame, separator: str = "_") -> DataFrame:
    """Flatten nested structs into one column per leaf field, named by its path. Arrays are not exploded."""
    quoted_paths = {
        separator.join(path): ".".join(f"`{name}`" for name in path)
        for path in _leaves(documents.schema)
    }
    return documents.select(
        [col(field).alias(name) for name, field in quoted_paths.items()]
    )


def nest_children(
    parents: DataFrame, children: DataFrame, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Nest each parent's children in an array of structs, sorted ascending by their columns from left to right.

    Parents without children get an empty array, and children without a parent are dropped.
    """
    child_struct = struct(*children.drop(*key_cols).columns)
    child_arrays = children.groupBy(*key_cols).agg(
        sort_array(collect_list(child_struct)).alias(output_col)
    )
    return parents.join(child_arrays, list(key_cols), "left").withColumn(
        output_col, coalesce(output_col, array())
    )
