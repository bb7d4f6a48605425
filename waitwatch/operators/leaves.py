"""Flatten JSON objects with an unknown schema into one column per leaf.

A *leaf* is a non-object field at any depth outside arrays, named by its dot-separated key path. Schema inference is
distributed: each task infers leaf names and types for its own documents, and the driver collects only the merged list.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_size,
    col,
    concat,
    exists,
    explode,
    flatten,
    inline,
    is_variant_null,
    lit,
    map_entries,
    map_from_entries,
    regexp_count,
    regexp_extract,
    schema_of_variant_agg,
    sequence,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)

from waitwatch.functions.binding import let
from waitwatch.functions.json_values import as_array, json_type, as_map
from waitwatch.operators.documents import with_json_object

MAX_COLUMNS = 10_000
LEAVES_COLUMN = "_leaves"

# Maps each inferred Spark type to (JSON type, storage type). Any other type is treated as mixed.
_TYPES = {
    "STRING": ("string", "string"),
    "BIGINT": ("number", "bigint"),
    "DECIMAL": ("number", "double"),
    "DOUBLE": ("number", "double"),
    "BOOLEAN": ("boolean", "boolean"),
    "ARRAY": ("array", "variant"),
    "VOID": ("null", "string"),
}
_MIXED = ("mixed", "variant")
_VALUE_COLUMN_TYPES = {
    "text_val": _TYPES["STRING"],
    "number_val": _TYPES["DOUBLE"],
    "bool_val": _TYPES["BOOLEAN"],
}


@dataclass(frozen=True, order=True)
class LeafField:
    """A leaf's name, JSON type (``mixed`` if its values differ in type) and Spark storage type."""

    name: str
    json_type: str
    stored_as: str


def _fields_to_nodes(prefix: Column, fields: Column) -> Column:
    def to_node(field: Column) -> Column:
        name = concat(prefix, field["key"])
        value = field["value"]
        return struct(
            name.alias("name"), value.alias("value"), as_map(value).alias("fields")
        )

    return transform(map_entries(fields), to_node)


def _opened(nodes: Column, _: Column) -> Column:
    """Flatten one level of nesting by replacing each object in ``nodes`` with its fields."""

    def is_object(node: Column) -> Column:
        return node["fields"].isNotNull()

    def expand_node(node: Column) -> Column:
        children = _fields_to_nodes(concat(node["name"], lit(".")), node["fields"])
        return when(is_object(node), children).otherwise(array(node))

    return when(
        exists(nodes, is_object), flatten(transform(nodes, expand_node))
    ).otherwise(nodes)


def _to_leaf_map(nodes: Column) -> Column:
    """Map leaf names to values, converting JSON nulls to SQL nulls. If names collide, keep the first leaf."""

    def build_entries(names: Column) -> Column:
        unique_nodes = F.filter(
            nodes, lambda node, index: array_position(names, node["name"]) == index + 1
        )
        return transform(
            unique_nodes,
            lambda node: struct(
                node["name"], when(~is_variant_null(node.value), node.value)
            ),
        )

    return map_from_entries(let(nodes["name"], build_entries))


def with_leaves(documents_df: DataFrame, json_col: str) -> DataFrame:
    """Add the ``LEAVES_COLUMN`` map, null unless ``json_col`` is a JSON object. Duplicate keys keep the last value."""
    levels = sequence(lit(1), regexp_count(json_col, lit(r"\{")))
    leaves = aggregate(
        levels, _fields_to_nodes(lit(""), as_map(LEAVES_COLUMN)), _opened, _to_leaf_map
    )
    return with_json_object(documents_df, col(json_col), LEAVES_COLUMN).withColumn(
        LEAVES_COLUMN, leaves
    )


def infer_leaf_fields(
    documents_df: DataFrame, max_columns: int = MAX_COLUMNS
) -> list[LeafField]:
    """Infer all leaf fields in the output of ``with_leaves``, sorted by name.

    Dynamic keys such as ids can make the schema unbounded, so this raises ``ValueError`` above ``max_columns``.
    """
    inferred_type = regexp_extract(schema_of_variant_agg("value"), "^[A-Z]+", 0)
    leaf_types = (
        documents_df.select(explode(LEAVES_COLUMN))
        .groupBy("key")
        .agg(inferred_type)
        .limit(max_columns + 1)
        .collect()
    )
    if len(leaf_types) > max_columns:
        raise ValueError(
            f"the documents have over {max_columns} different leaves, too many for one table"
        )
    return sorted(
        LeafField(name, *_TYPES.get(spark_type, _MIXED))
        for name, spark_type in leaf_types
    )


def flatten_documents(
    documents_df: DataFrame, leaves: Sequence[LeafField]
) -> DataFrame:
    """Replace the map added by ``with_leaves`` with one column per leaf. Arrays and mixed values are variants.

    Spark column names are case-insensitive, so colliding names get a suffix: ``~2``, ``~3`` and so on. The column
    metadata, which Parquet preserves, always holds the original ``leaf`` name and its ``json_type``.
    """
    columns = []
    used_names = {name.upper().casefold() for name in documents_df.columns}
    for leaf in leaves:
        candidates = itertools.chain(
            [leaf.name], (f"{leaf.name}~{suffix}" for suffix in itertools.count(2))
        )
        name = next(
            candidate
            for candidate in candidates
            if candidate.upper().casefold() not in used_names
        )
        used_names.add(name.upper().casefold())
        value = try_element_at(LEAVES_COLUMN, lit(leaf.name)).cast(leaf.stored_as)
        columns.append(
            value.alias(name, metadata={"leaf": leaf.name, "json_type": leaf.json_type})
        )
    return documents_df.select("*", *columns).drop(LEAVES_COLUMN)


def cells(flat_df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot ``flatten_documents`` output to one row per non-null value, with ``id_cols`` and typed value columns."""
    fields = {f"_{index}": field for index, field in enumerate(flat_df.schema)}
    cell_structs = [
        struct(
            *map(lit, (field.metadata["leaf"], field.metadata["json_type"])),
            col(name).cast("variant"),
        )
        for name, field in fields.items()
        if "leaf" in field.metadata
    ]
    cell_array = array(*cell_structs).cast(
        "array<struct<column_name: string, column_type: string, value: variant>>"
    )
    id_exprs = (col(f"_{flat_df.columns.index(name)}").alias(name) for name in id_cols)
    value = col("value")
    declared_type = col("column_type")
    unpivoted_df = (
        flat_df.toDF(*fields)
        .select(*id_exprs, inline(cell_array))
        .filter(value.isNotNull())
    )
    typed_df = unpivoted_df.withColumn(
        "_type",
        when(declared_type == _MIXED[0], json_type(value)).otherwise(declared_type),
    )

    def when_type(type_name: str, expr: Column) -> Column:
        return when(col("_type") == type_name, expr)

    scalar_exprs = {
        name: when_type(type_name, value.cast(stored_as))
        for name, (type_name, stored_as) in _VALUE_COLUMN_TYPES.items()
    }
    array_exprs = {
        "list_length": when_type("array", array_size(as_array(value))),
        "list_json": when_type("array", to_json(value)),
    }
    return typed_df.withColumns(scalar_exprs | array_exprs).drop("value", "_type")
