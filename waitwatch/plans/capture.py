"""Process browser traffic captured while visiting each option, which provides the option's service URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from waitwatch.functions.text import decode_utf8
from waitwatch.operators.keyed import latest_per_key

# URL substring that identifies a processing-time request.
TIME_REQUEST_PATH = "/api/processingtime/"


def filter_time_requests(captured_df: DataFrame) -> DataFrame:
    """Keep only processing-time requests, dropping scripts, images and other traffic."""
    return captured_df.filter(col("url").contains(TIME_REQUEST_PATH))


def get_latest_time_requests(captured_df: DataFrame) -> DataFrame:
    """Return the latest processing-time request for each option, with or without a response."""
    return latest_per_key(
        filter_time_requests(captured_df).filter(col("option_id").isNotNull()),
        ["option_id"],
    )


def get_latest_responses(captured_df: DataFrame) -> DataFrame:
    """Return each option's latest time request with its decoded response. Never falls back to an earlier response."""
    body = col("response_body")
    return get_latest_time_requests(captured_df.drop("requested_at")).select(
        "option_id",
        "seq",
        "url",
        body.isNotNull().alias("has_response"),
        decode_utf8(body).alias("response_text"),
    )


def get_replay_responses(captured_df: DataFrame) -> DataFrame:
    """Return the latest response for each URL, in the schema expected by ``sources.service.replay``."""
    latest_df = latest_per_key(
        captured_df.select("url", "seq", "response_body"), ["url"]
    )
    return latest_df.select(
        col("url").alias("api_url"), col("response_body").alias("recorded")
    )
