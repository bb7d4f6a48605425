"""Read directories of saved responses: one file per response, named ``<run date>_<option id>_<seq>.json``."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, octet_length, regexp_extract

from waitwatch.functions.text import decode_utf8
from waitwatch.operators.keyed import latest_per_key
from waitwatch.schemas import PAYLOADS_SCHEMA
from waitwatch.sources.whole_files import read_whole_files

_FILE_NAME_PATTERN = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})_(-?[0-9]+)_(-?[0-9]+)\.json\z"
_FILE_NAME_FIELDS = {
    "rundate": (1, "date"),
    "option_id": (2, "long"),
    "seq": (3, "long"),
}


def read_saved_responses(
    spark: SparkSession, location: str, run_date: datetime.date | None = None
) -> DataFrame:
    """Return one row per ``file``, with the fields parsed from its name, ``size_bytes`` and its content as ``body``.

    The body is null if it is not valid UTF-8, and fields that cannot be parsed from the name are null. Reads
    recursively and skips hidden files. If ``run_date`` is given, only files named for that date are read.
    """
    files_df = read_whole_files(
        spark, location, "[!._]*" if run_date is None else f"{run_date}_*"
    )
    parsed_fields = [
        regexp_extract("file", _FILE_NAME_PATTERN, group).try_cast(dtype).alias(name)
        for name, (group, dtype) in _FILE_NAME_FIELDS.items()
    ]
    size = octet_length("content").cast("long")
    return files_df.select(
        "file",
        *parsed_fields,
        size.alias("size_bytes"),
        decode_utf8(col("content")).alias("body"),
    )


def has_valid_file_name() -> Column:
    """Return a condition that is true when every field was parsed from the file name."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in _FILE_NAME_FIELDS))


def to_payloads(files_df: DataFrame) -> DataFrame:
    """Convert validly named files to a payload log, deduplicating on the parsed fields and keeping the last by path.

    Files carry no fetch time, so ``fetched_at`` is set to the start of the run date.
    """
    deduplicated_df = latest_per_key(
        files_df.filter(has_valid_file_name()), list(_FILE_NAME_FIELDS), "file"
    )
    return deduplicated_df.withColumn(
        "fetched_at", col("rundate").cast("timestamp_ntz")
    ).select(*PAYLOADS_SCHEMA.names)
