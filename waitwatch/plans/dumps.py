"""Parse options and observations from another tracker's dumps, which are JSON Lines with mixed schemas."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct, when, zeroifnull

from waitwatch.functions.dates import parse_published_date, parse_iso_timestamp
from waitwatch.functions.json_values import (
    as_double,
    as_string,
    as_long,
    get_json_value,
)
from waitwatch.functions.numbers import UNSIGNED_DECIMAL, finite_or_null
from waitwatch.operators.documents import with_json_object
from waitwatch.operators.joins import lookup_join
from waitwatch.operators.keyed import union_by_name
from waitwatch.plans.collect import is_reject
from waitwatch.schemas import OBSERVATIONS_SCHEMA, OPTIONS_SCHEMA, SERIES_KEY

# The columns present in a dump, and the JSON keys that differ from their column names.
DUMP_COLUMNS = [name for name in OBSERVATIONS_SCHEMA.names if name != "written_at"]
COLUMN_TO_JSON_KEY = {
    "form_key": "formKey",
    "category_key": "categoryKey",
    "office_key": "officeKey",
    "option_id": "id",
}

_QUOTED_NUMBER_PATTERN = rf"\A-?{UNSIGNED_DECIMAL}(?:[eE][-+]?[0-9]++)?\z"


def _members(columns: Sequence[str]) -> dict[str, Column]:
    return {
        name: get_json_value("document", f"$.{COLUMN_TO_JSON_KEY.get(name, name)}")
        for name in columns
    }


def _has_required_fields(*required_cols: str) -> Column:
    return expr(
        " AND ".join(f"{name} IS NOT NULL" for name in (*required_cols, *SERIES_KEY))
    ).alias("readable")


def dumped_observations(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``DUMP_COLUMNS``, flagging it ``readable`` if it has an id, a date and all labels.

    ``time_val`` may be a number or a numeric string. Values of any other type become null; unknown keys are ignored.
    """
    json_values = _members(DUMP_COLUMNS)
    columns = {name: as_string(value) for name, value in json_values.items()}
    quoted_number = when(
        columns["time_val"].rlike(_QUOTED_NUMBER_PATTERN),
        columns["time_val"].try_cast("double"),
    )
    columns["time_val"] = finite_or_null(
        coalesce(as_double(json_values["time_val"]), quoted_number)
    )
    typed_df = with_json_object(lines, col("line"), "document").withColumns(columns)
    parsed_df = typed_df.withColumn("rundate", parse_published_date(col("rundate")))
    return parsed_df.select(
        "line", *DUMP_COLUMNS, _has_required_fields("id", "rundate")
    )


def dumped_options(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into the catalog's columns, flagging it ``readable`` if it has an integer id and all labels.

    The id may be a numeric string. ``gather_date`` is parsed as written, and is null if it is not a valid timestamp.
    """
    json_values = _members(OPTIONS_SCHEMA.names)
    columns = {name: as_string(value) for name, value in json_values.items()}
    quoted_id = when(
        columns["option_id"].rlike(r"\A-?[0-9]++\z"),
        columns["option_id"].try_cast("long"),
    )
    columns["option_id"] = coalesce(as_long(json_values["option_id"]), quoted_id)
    typed_df = with_json_object(lines, col("line"), "document").withColumns(columns)
    parsed_df = typed_df.withColumn(
        "gather_date", parse_iso_timestamp(col("gather_date"))
    )
    return parsed_df.select(
        "line", *OPTIONS_SCHEMA.names, _has_required_fields("option_id")
    )


def check_series_continuity(
    history: DataFrame, options: DataFrame, run_date: datetime.date
) -> DataFrame:
    """Report each series of a migrated history: its option count, existing row count and wait time on ``run_date``.

    ``status`` is ``ended`` if the run has no row for the series, and ``rejected`` if that row was rejected. Otherwise it
    is ``started`` for a new series or ``continued`` for an existing one. If the run has several rows, the highest id wins.
    """
    is_new = col("source").isNotNull() & (col("rundate") == run_date)
    # Taking the max of a struct forces a sort-based aggregation, so count the existing rows separately to avoid sorting them.
    existing_stats = (
        history.filter(~is_new)
        .groupBy(*SERIES_KEY)
        .agg(count("*").alias("rows"), F.max("rundate").alias("last"))
    )
    new_record = struct(
        "id", "time_val", "time_units", is_reject().alias("is_reject")
    ).alias("new")
    per_series = (
        union_by_name(
            existing_stats, history.filter(is_new).select(*SERIES_KEY, new_record)
        )
        .groupBy(*SERIES_KEY)
        .agg(
            zeroifnull(F.sum("rows")).alias("kept_rows"),
            F.max("last").alias("last_kept_date"),
            F.max("new").alias("new"),
        )
    )
    status = (
        when(col("new").isNull(), "ended")
        .when(col("new.is_reject"), "rejected")
        .when(col("kept_rows") == 0, "started")
        .otherwise("continued")
    )
    with_option_counts = lookup_join(
        per_series, options.groupBy(*SERIES_KEY).count(), SERIES_KEY, "left"
    )
    option_count = zeroifnull("count").alias("option_count")
    return with_option_counts.select(
        *SERIES_KEY,
        option_count,
        "kept_rows",
        "last_kept_date",
        "new.time_val",
        "new.time_units",
        status.alias("status"),
    )
