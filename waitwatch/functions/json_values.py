"""Typed access to parsed JSON (Spark's variant type).

``from_json`` cannot distinguish ``"2.5"`` from ``2.5``, or a missing key from a null one, and the rules for
durations and orders depend on both. Here a type mismatch returns null without affecting other fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    schema_of_variant,
    str_to_map,
    struct,
    substring_index,
    transform,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)


def get_json_value(value: Column | str, path: str) -> Column:
    """Return the variant at a JSON path, or SQL null if the path is missing. A JSON null stays a variant null."""
    return try_variant_get(value, path, "variant")


def as_array(value: Column | str, path: str = "$") -> Column:
    """Convert a JSON array to an array of variants. Other types return null."""
    return try_variant_get(value, path, "array<variant>")


def as_map(value: Column | str) -> Column:
    """Convert a JSON object to a map of variants. Other types return null."""
    return try_variant_get(value, "$", "map<string,variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name: ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``."""
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    json_type_names = str_to_map(
        lit("OBJECT:object,ARRAY:array,STRING:string,BOOLEAN:boolean,VOID:null")
    )
    return when(
        value.isNotNull(),
        coalesce(try_element_at(json_type_names, variant_type), lit("number")),
    )


def as_string(value: Column) -> Column:
    return when(
        schema_of_variant(value) == "STRING", try_variant_get(value, "$", "string")
    )


def as_long(value: Column) -> Column:
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", "bigint")
    )


def as_double(value: Column) -> Column:
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"),
        try_variant_get(value, "$", "double"),
    )


def as_type(value: Column, data_type: DataType) -> Column:
    """Recursively convert a JSON value to ``data_type``. Keys are case-sensitive and unknown keys are ignored."""
    match data_type:
        case StringType():
            return as_string(value)
        case LongType():
            return as_long(value)
        case DoubleType():
            return as_double(value)
        case ArrayType():
            return transform(
                as_array(value), lambda element: as_type(element, data_type.elementType)
            )
        case StructType():
            return struct(
                *(
                    as_type(
                        get_json_value(value, f"$['{field.name}']"), field.dataType
                    ).alias(field.name)
                    for field in data_type
                )
            )
    raise TypeError(f"JSON has no counterpart of {data_type.simpleString()}")
