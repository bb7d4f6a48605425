"""Batch and streaming readers for input datasets stored as Parquet files or directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waitwatch import schemas
from waitwatch.storage import Location

# Schemas of the datasets in a data directory, each stored as `<name>.parquet`.
DATASET_SCHEMAS = {
    "form_options": schemas.OPTIONS_SCHEMA,
    "option_pages": schemas.OPTION_PAGES_SCHEMA,
    "observations": schemas.OBSERVATIONS_SCHEMA,
    "api_payloads": schemas.PAYLOADS_SCHEMA,
    "result_pages": schemas.RESULT_PAGES_SCHEMA,
    "request_log": schemas.CAPTURED_REQUESTS_SCHEMA,
    "central_results": schemas.MONTHLY_EVENTS_SCHEMA,
    "dashboard_requests": schemas.DASHBOARD_REQUESTS_SCHEMA,
    "order_store": schemas.ORDERS_SCHEMA,
    "order_requests": schemas.ORDER_REQUESTS_SCHEMA,
    "orders": schemas.FLAT_ORDERS_SCHEMA,
    "lineitem": schemas.FLAT_LINES_SCHEMA,
    "part": schemas.PRODUCTS_SCHEMA,
}


def read_parquet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema. Columns missing from older files are read as null."""
    return spark.read.schema(schema).parquet(location)


def stream_parquet(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory. ``location`` may also be a single file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, location).is_file():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent, separator, file_name = location.rpartition("/")
        location = f"{parent}{separator}{{{file_name}}}"
    return reader.parquet(location)


def dataset_location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset listed in ``DATASET_SCHEMAS`` from a data directory."""
    return read_parquet(spark, dataset_location(data_dir, name), DATASET_SCHEMAS[name])


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_dataset(spark, data_dir, name) for name in names]


def dataset_locations(data_dir: str, *names: str) -> list[str]:
    return [dataset_location(data_dir, name) for name in names]
