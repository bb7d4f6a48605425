"""Discover the structure of JSON documents whose schema is not known in advance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    ifnull,
    lit,
    map_entries,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from waitwatch.functions.json_values import as_array, json_type, as_map
from waitwatch.operators.documents import with_json_fields

_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+(?![0-9.eE+-])"
_UP_TO_NEXT_SCALAR = (
    rf'\G((?:[^"0-9-]++|"{_STRING_BODY}"\s*+:)*+)(?:("){_STRING_BODY}"|{_NUMBER})'
)


def skeleton(text: Column | str) -> Column:
    """Mask JSON numbers as ``0`` and string values as ``"0"``, so that documents with the same structure compare equal.

    Only well-formed values are replaced, so the result is well-formed if and only if the input is.
    """
    return regexp_replace(text, _UP_TO_NEXT_SCALAR, r"$1$2\0$2")


def _node(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))


def _child_nodes(node: Column) -> Column:
    path, value = node["path"], node["value"]
    object_children = transform(
        map_entries(as_map(value)),
        lambda entry: _node(concat(path, lit("."), entry["key"]), entry["value"]),
    )
    array_children = transform(
        as_array(value), lambda element: _node(concat(path, lit("[]")), element)
    )
    return coalesce(object_children, array_children, array())


def _descend(walk: Column, _: Column) -> Column:
    """Run one breadth-first traversal step: record the current level's nodes and advance to their children.

    Nodes are encoded as ``type:path`` strings because Spark deduplicates strings by hashing, but structs
    by pairwise comparison.
    """
    level_paths = transform(
        walk["level"],
        lambda node: concat_ws(
            ":", ifnull(json_type(node["value"]), lit("invalid")), node["path"]
        ),
    )
    next_state = struct(
        concat(walk["found"], array_distinct(level_paths)).alias("found"),
        flatten(transform(walk["level"], _child_nodes)).alias("level"),
    )
    return when(size(walk["level"]) == 0, walk).otherwise(next_state)


def explode_json_paths(df: DataFrame, json_col: str) -> DataFrame:
    """Explode ``json_col`` into one row per distinct ``path`` and ``json_type`` it contains, at any depth.

    The root is ``$``, an object member appends ``.key`` and an array element appends ``[]``. Null or malformed
    JSON yields the root with the type ``invalid``. The traversal is breadth-first within each row, so it needs
    no shuffle. A document's depth is bounded by its number of opening brackets.
    """
    depths = sequence(lit(0), zeroifnull(regexp_count(json_col, lit(r"[\[{]"))))
    initial_state = struct(
        array().cast("array<string>").alias("found"),
        array(_node(lit("$"), col("_document"))).alias("level"),
    )
    typed_paths = array_distinct(aggregate(depths, initial_state, _descend)["found"])
    nodes = with_json_fields(df, json_col, _document="$").withColumn(
        "_node", explode(typed_paths)
    )
    parts = split("_node", ":", 2)
    return nodes.withColumns({"path": parts[1], "json_type": parts[0]}).drop(
        json_col, "_document", "_node"
    )
