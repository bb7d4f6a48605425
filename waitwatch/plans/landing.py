"""Data quality checks on landed data, run before or instead of writing it to the history."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    ifnull,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from waitwatch.functions import durations
from waitwatch.functions.json_values import (
    as_double,
    as_string,
    as_array,
    get_json_value,
)
from waitwatch.functions.numbers import parse_decimal
from waitwatch.operators.documents import with_json_fields
from waitwatch.operators.json_paths import explode_json_paths, skeleton
from waitwatch.plans.collect import (
    SOURCE_DATES,
    SUBTYPES_PATH,
    accepted_amount,
    is_valid_duration,
    is_reject,
    deduplicate_landed,
)
from waitwatch.schemas import SERIES_KEY

DURATION_TOLERANCE = 1e-9


def _is_close(left: str, right: str) -> Column:
    return (col(left) == col(right)) | (
        F.abs(col(left) - col(right)) <= DURATION_TOLERANCE
    )


def missing_payloads(
    options: DataFrame,
    payloads: DataFrame,
    start_date: datetime.date,
    end_date: datetime.date,
) -> DataFrame:
    """Find options without a payload and payloads without an option, for each day in the inclusive date range."""
    received_dates = (
        payloads.filter(col("rundate").between(start_date, end_date))
        .select("option_id", "rundate")
        .groupBy("option_id")
        .agg(collect_set("rundate").alias("seen"))
    )
    expected = options.select(
        "option_id",
        when(col("api_url").isNull(), "no_url").otherwise("missing").alias("problem"),
    )
    date_range = sequence(lit(start_date), lit(end_date))
    missing_dates = coalesce(array_except(date_range, "seen"), date_range)
    return expected.join(received_dates, "option_id", "full").select(
        explode(
            when(col("problem").isNull(), col("seen")).otherwise(missing_dates)
        ).alias("rundate"),
        "option_id",
        ifnull("problem", lit("unknown_option")).alias("problem"),
    )


def reconcile_collectors(
    api_observations: DataFrame, page_observations: DataFrame
) -> DataFrame:
    """Full outer join the API and page collectors' observations, with a ``status`` showing whether they agree."""

    def select_with_prefix(observations: DataFrame, prefix: str) -> DataFrame:
        return observations.select(
            "id",
            "rundate",
            col("time_val").alias(f"{prefix}_val"),
            col("time_units").alias(f"{prefix}_units"),
            is_reject().alias(f"{prefix}_rejected"),
        )

    api_rejected = col("api_rejected")
    page_rejected = col("page_rejected")
    status = (
        when(page_rejected.isNull(), "api_only")
        .when(api_rejected.isNull(), "page_only")
        .when(api_rejected & page_rejected, "both_rejected")
        .when(api_rejected, "api_rejected")
        .when(page_rejected, "page_rejected")
        .when(
            (col("api_units") == col("page_units")) & _is_close("api_val", "page_val"),
            "agree",
        )
        .otherwise("differ")
    )
    joined = select_with_prefix(api_observations, "api").join(
        select_with_prefix(page_observations, "page"), ["id", "rundate"], "full"
    )
    return joined.withColumn("status", status).drop("api_rejected", "page_rejected")


def build_change_feed(collected: DataFrame, stored: DataFrame) -> DataFrame:
    """Preview an upsert of ``collected``: one row per id that would be inserted, repaired, broken or updated."""

    def select_with_prefix(observations: DataFrame, prefix: str) -> DataFrame:
        return observations.select(
            "id",
            col("time_val").alias(f"{prefix}_val"),
            is_reject().alias(f"{prefix}_rejected"),
            struct(
                "rundate", *SERIES_KEY, *SOURCE_DATES, "time_units", "form_result_msg"
            ).alias(prefix),
        )

    was_rejected = col("old_rejected")
    is_rejected = col("new_rejected")
    same_value = coalesce(
        _is_close("old_val", "new_val"), col("old_val").eqNullSafe(col("new_val"))
    )
    change_type = (
        when(was_rejected.isNull(), "inserted")
        .when(was_rejected & ~is_rejected, "repaired")
        .when(is_rejected & ~was_rejected, "broken")
        .when((col("old") != col("new")) | ~same_value, "updated")
    )
    joined = select_with_prefix(collected, "new").join(
        select_with_prefix(stored, "old"), "id", "left"
    )
    return joined.select(
        "id", "new.rundate", change_type.alias("change"), "old_val", "new_val"
    ).dropna(subset="change")


def parse_amount(value: Column) -> Column:
    """Parse a JSON number or a decimal string, returning null for any other value."""
    return coalesce(as_double(value), parse_decimal(as_string(value)))


def _explode_range_entries(payloads: DataFrame) -> DataFrame:
    subtypes = with_json_fields(
        deduplicate_landed(payloads.drop("fetched_at")), "body", subtypes=SUBTYPES_PATH
    ).select(
        "option_id",
        "rundate",
        posexplode(as_array("subtypes")).alias("subtype_index", "subtype"),
    )
    entries = subtypes.select(
        "*", posexplode(as_array("subtype", "$.range")).alias("range_index", "entry")
    )
    return entries.withColumns(
        {name: get_json_value("entry", f"$.{name}") for name in ("value", "unit")}
    ).select(
        "option_id",
        "rundate",
        (col("subtype_index") + 1).alias("subtype_position"),
        (col("range_index") + 1).alias("range_position"),
        parse_amount(col("value")).alias("amount"),
        as_string(col("unit")).alias("unit"),
        "entry",
    )


def extract_all_ranges(payloads: DataFrame) -> DataFrame:
    """Extract every subtype's range entries from the latest response per option and run date, without unit conversion."""
    return _explode_range_entries(payloads).drop("entry")


def convert_ranges(payloads: DataFrame) -> DataFrame:
    """Like ``extract_all_ranges``, plus the time and unit the collector would store. Both are null for rejected entries."""
    value = get_json_value("entry", "$.value")
    raw_unit = get_json_value("entry", "$.unit")
    unit = raw_unit.cast("string")
    amount = col("accepted_amount")
    is_valid = raw_unit.isNotNull() & is_valid_duration(amount, value, unit)
    converted_cols = {
        "time_val": durations.to_months(amount, unit),
        "time_units": durations.converted_unit(unit),
    }
    entries = _explode_range_entries(payloads).withColumn(
        "accepted_amount", accepted_amount(value, unit)
    )
    converted = entries.withColumns(
        {name: when(is_valid, column) for name, column in converted_cols.items()}
    )
    return converted.drop("entry", "accepted_amount")


def summarize_schema_drift(payloads: DataFrame) -> DataFrame:
    """Return the response count and the first and last run date for each JSON path and type.

    Responses are pre-aggregated by JSON skeleton, so each distinct structure is traversed once, not once per response.
    """
    responses = payloads.select("seq", "rundate", "body").distinct()
    skeleton_stats = responses.groupBy(skeleton("body").alias("skeleton")).agg(
        count("*").alias("responses"),
        F.min("rundate").alias("first_rundate"),
        F.max("rundate").alias("last_rundate"),
    )
    return (
        explode_json_paths(skeleton_stats, "skeleton")
        .groupBy("path", "json_type")
        .agg(
            F.sum("responses").alias("responses"),
            F.min("first_rundate").alias("first_rundate"),
            F.max("last_rundate").alias("last_rundate"),
        )
    )
