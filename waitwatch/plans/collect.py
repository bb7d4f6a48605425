"""Parse landed API responses and result pages into observations.

Each option and run date produces one observation. If no duration can be parsed, it is a *reject*: it has
a ``form_result_msg`` instead of a value and a unit. Rejects are still stored, so that a bad response
neither fails the run nor is silently dropped.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    get,
    ifnull,
    is_variant_null,
    isnotnull,
    lit,
    raise_error,
    size,
    when,
)

from waitwatch.functions import durations, html
from waitwatch.functions.json_values import as_double, as_string
from waitwatch.functions.labels import observation_id
from waitwatch.functions.numbers import parse_decimal, parse_integer
from waitwatch.operators.documents import with_json_fields
from waitwatch.operators.joins import lookup_join
from waitwatch.operators.keyed import latest_per_key, upsert
from waitwatch.schemas import SERIES_KEY

API, PAGE = "api", "page"

# JSON paths in the service response. The published time is the second entry in the first subtype's range.
SUBTYPES_PATH = "$.data.processing_time.subtypes"
FIRST_SUBTYPE_PATH = f"{SUBTYPES_PATH}[0]"
PUBLISHED_ENTRY_PATH = f"{FIRST_SUBTYPE_PATH}.range[1]"
SOURCE_DATES = ("publication_date", "service_request_date")
RESULT_CLASS = "range"
API_REJECT_MESSAGE = "Something happened"


def is_reject() -> Column:
    """Return whether an observation is a reject. An empty message also marks a reject."""
    return col("form_result_msg").isNotNull()


def deduplicate_landed(landed_df: DataFrame) -> DataFrame:
    """Keep the latest landed row for each option and run date, even if an earlier attempt had a better result.

    A row with a null ``seq`` cannot be ordered, so it fails the job.
    """
    order_by = coalesce("seq", raise_error("a landed row has no seq"))
    return latest_per_key(landed_df, ["option_id", "rundate"], order_by)


def join_option_labels(landed_df: DataFrame, options: DataFrame) -> DataFrame:
    """Join ``deduplicate_landed`` output to the option labels, dropping rows for unknown options.

    Retries are already deduplicated, so a frequently polled option does not skew the join.
    """
    return landed_df.join(options.select("option_id", *SERIES_KEY), "option_id")


def extract_published_fields(responses_df: DataFrame) -> DataFrame:
    """Replace the JSON ``body`` with its first ``subtype`` and that subtype's ``value``, ``unit`` and dates."""
    paths = {name: f"{PUBLISHED_ENTRY_PATH}.{name}" for name in ("value", "unit")}
    paths |= {name: f"{FIRST_SUBTYPE_PATH}.{name}" for name in SOURCE_DATES}
    return with_json_fields(
        responses_df, "body", subtype=FIRST_SUBTYPE_PATH, **paths
    ).drop("body")


def accepted_amount(value: Column, unit: Column) -> Column:
    """Parse a JSON ``value`` as a number. A string must hold an integer for weeks and days, otherwise a decimal."""
    string_value = as_string(value)
    parsed_value = when(
        durations.is_convertible_unit(unit), parse_integer(string_value)
    ).otherwise(parse_decimal(string_value))
    return coalesce(as_double(value), parsed_value)


def is_valid_duration(amount: Column, value: Column, unit: Column) -> Column:
    """Return whether ``value`` is a valid duration given its ``accepted_amount``. Unconverted units allow JSON null."""
    return amount.isNotNull() | (
        ~durations.is_convertible_unit(unit) & is_variant_null(value)
    )


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each labelled JSON response into one observation.

    Weeks and days require a number or an integer string. Other units are not converted and allow a number,
    a decimal string or a JSON null. Anything else is a reject, which retains any dates that are present.
    """
    value, unit = col("value"), col("unit")
    is_complete = reduce(and_, map(isnotnull, (value, unit, *SOURCE_DATES)))
    fields_df = extract_published_fields(responses_df).withColumns(
        {"complete": is_complete}
        | {name: col(name).cast("string") for name in ("unit", *SOURCE_DATES)}
    )
    parsed_df = fields_df.withColumn("amount", accepted_amount(value, unit))
    is_valid = col("complete") & is_valid_duration(col("amount"), value, unit)
    return _build_observations(parsed_df, API, is_valid, lit(API_REJECT_MESSAGE))


def extract_result_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``result_text``, the text of the page's result element, or null if there is none."""
    return pages.withColumn(
        "result_text",
        html.extract_element_text(
            html.strip_comments_and_scripts("html"), RESULT_CLASS
        ),
    ).drop("html")


def parse_result_texts(texts_df: DataFrame) -> DataFrame:
    """Parse each labelled ``result_text`` into one observation.

    A valid duration is exactly two tokens, a number and a unit, and weeks and days must be integers. Any
    other text is stored as the reject message.
    """
    tokens = col("tokens")
    number, unit = get(tokens, 0), get(tokens, 1)
    parsed_df = texts_df.withColumn(
        "tokens", durations.tokenize_duration(ifnull("result_text", lit("")))
    ).withColumns(
        {"amount": number.try_cast("double"), "unit": unit}
        | dict.fromkeys(SOURCE_DATES, lit(None).cast("string"))
    )
    has_invalid_fraction = durations.is_convertible_unit(unit) & number.contains(".")
    is_valid = (
        (size(tokens) == 2) & durations.is_numeric_token(number) & ~has_invalid_fraction
    )
    return _build_observations(parsed_df, PAGE, is_valid, array_join(tokens, " "))


def _build_observations(
    parsed_df: DataFrame, source: str, is_valid: Column, reject_message: Column
) -> DataFrame:
    """Build history rows from ``amount`` and ``unit``. ``written_at`` is the fetch time, so reruns are idempotent."""
    is_accepted = col("accepted")
    unit = col("unit")
    return parsed_df.withColumn("accepted", is_valid).select(
        observation_id().alias("id"),
        "rundate",
        *SERIES_KEY,
        *SOURCE_DATES,
        when(is_accepted, durations.to_months(col("amount"), unit)).alias("time_val"),
        when(is_accepted, durations.converted_unit(unit)).alias("time_units"),
        when(~is_accepted, reject_message).alias("form_result_msg"),
        col("fetched_at").alias("written_at"),
        lit(source).alias("source"),
        "seq",
    )


def observations_from_payloads(payloads: DataFrame, options: DataFrame) -> DataFrame:
    """Build one observation per catalogued option and run date from a log of JSON responses."""
    return parse_responses(join_option_labels(deduplicate_landed(payloads), options))


def observations_from_pages(pages: DataFrame, options: DataFrame) -> DataFrame:
    """Build one observation per catalogued option and run date from a log of result pages."""
    return parse_result_texts(
        extract_result_text(join_option_labels(deduplicate_landed(pages), options))
    )


def preview_form_upsert(
    observations_df: DataFrame, payloads: DataFrame, options: DataFrame, form: str
) -> DataFrame:
    """Return one form's rows as they would be after upserting ``payloads``, parsing only that form's responses.

    Option ids of other forms still matter: after a renumbering, they can overwrite this form's existing rows.
    """
    matches_form = col("form_key") == form
    form_payloads_df = lookup_join(
        payloads, options.filter(matches_form).select("option_id"), ["option_id"]
    )
    updates_df = observations_from_payloads(
        form_payloads_df, options.filter(matches_form)
    )
    landed_keys_df = join_option_labels(
        payloads.select("option_id", "rundate").distinct(), options
    )
    return upsert(
        observations_df.filter(matches_form),
        updates_df,
        ["id"],
        displaced=landed_keys_df.select(observation_id().alias("id")),
    )
