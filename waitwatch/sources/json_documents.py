"""Read and write document collections as directories of JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's default format would truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_documents(documents: DataFrame, location: str) -> None:
    """Write each row as one document, omitting null fields at any depth. ``location`` must not already exist."""
    documents.write.options(
        ignoreNullFields=True, timestampNTZFormat=_TIMESTAMP_FORMAT
    ).json(location)


def read_documents(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read all documents. Missing fields are read as null; a document that does not match the schema fails the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(location)
