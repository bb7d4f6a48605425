"""Spark session config for tests and a helper for inspecting query plans."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Make small inputs execute like large ones, with shuffle joins and multiple partitions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def explain_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
