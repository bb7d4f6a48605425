"""Export chart data as JSON Lines, in the ``data`` and ``layout`` format that plotting libraries accept."""

from __future__ import annotations

import zlib
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    crc32,
    from_json,
    get_json_object,
    inline,
    lit,
    pmod,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from waitwatch.operators.joins import lookup_join
from waitwatch.operators.observed import materialize_with_metrics
from waitwatch.schemas import STRING, LONG, build_schema
from waitwatch.sources.table import Partitioning, Table
from waitwatch.storage import Location, pin

DEFAULT_NUM_SHARDS = 16

_HISTORY_CHART_SCHEMA = "form_key string, data array<struct<x: array<date>, y: array<double>, name: string>>"
_SOURCES_SCHEMA = build_schema(partition=STRING, stamp=STRING, shards=LONG)


@dataclass(frozen=True)
class ChartLayout:
    x_title: str
    y_title: str
    title: str = "Result"

    def column(self) -> Column:
        return struct(
            lit(self.title).alias("title"),
            struct(
                lit(self.x_title).alias("title"), lit("category").alias("type")
            ).alias("xaxis"),
            struct(lit(self.y_title).alias("title")).alias("yaxis"),
        )


HISTORY_LAYOUT = ChartLayout("Dates", "Times (in months)")
IMPACT_LAYOUT = ChartLayout("Years", "Impact score (%)")


def trace(name: str) -> Column:
    """Build a line trace from the array columns ``x`` and ``y``, labeled with the value of the column ``name``."""
    return struct("x", "y", col(name).alias("name"), lit("line").alias("type"))


def _export_table(spark: SparkSession, location: str) -> Table:
    return Table(
        spark,
        location,
        build_schema(line=STRING, shard=LONG),
        Partitioning("shard", LONG, "shard"),
        format="text",
    )


def _shard_column(key: str, shards: int) -> Column:
    return pmod(crc32(col(key).cast("string").cast("binary")), shards).alias("shard")


def _to_json_lines(
    charts: DataFrame, key: str, layout: ChartLayout, shards: int
) -> DataFrame:
    line = to_json(struct(key, "data", layout.column().alias("layout")))
    return charts.select(line.alias("line"), _shard_column(key, shards))


def write_charts(
    charts: DataFrame,
    key: str,
    layout: ChartLayout,
    location: str,
    shards: int = DEFAULT_NUM_SHARDS,
) -> None:
    """Overwrite the export at ``location`` with one JSON line per row of ``key`` and ``data`` (an array of traces).

    Keys can be too long for a directory name and can number in the millions, so the output is partitioned by
    ``shard=<CRC-32 of the key, modulo shards>``, which any client can compute.
    """
    table = _export_table(charts.sparkSession, location)
    existing_partitions = table.partitions()
    _invalidate_source_manifest(charts.sparkSession, location)
    table.replace_partitions(
        existing_partitions, _to_json_lines(charts, key, layout, shards)
    )


def rewrite_changed_shards(
    charts: DataFrame,
    key: str,
    layout: ChartLayout,
    location: str,
    shards: int = DEFAULT_NUM_SHARDS,
) -> None:
    """Like ``write_charts``, but overwrite only the shards that contain a row flagged ``is_changed``."""
    changed_shards = collect_set(when(col("is_changed"), _shard_column(key, shards)))
    charts, metrics = materialize_with_metrics(pin, charts, changed=changed_shards)
    lines_df = _to_json_lines(
        charts.where(size("data") > 0), key, layout, shards
    ).where(col("shard").isin(metrics["changed"]))
    _export_table(charts.sparkSession, location).replace_partitions(
        [str(shard) for shard in metrics["changed"]], lines_df
    )


def replace_charts(
    keys: DataFrame,
    charts: DataFrame,
    key: str,
    layout: ChartLayout,
    location: str,
    shards: int = DEFAULT_NUM_SHARDS,
) -> None:
    """Replace the lines for the distinct ``keys`` with ``charts``. Other lines in those shards are copied unchanged."""
    string_keys_df = keys.select(col(key).cast("string"))

    def replace_lines(existing_df: DataFrame) -> DataFrame:
        unchanged_df = lookup_join(
            existing_df.withColumn(key, get_json_object("line", f"$.{key}")),
            string_keys_df,
            [key],
            "left_anti",
        )
        return unchanged_df.drop(key).unionByName(
            _to_json_lines(charts, key, layout, shards)
        )

    _invalidate_source_manifest(charts.sparkSession, location)
    _export_table(charts.sparkSession, location).update(
        keys.select(_shard_column(key, shards)), replace_lines
    )


def read_chart(
    spark: SparkSession,
    location: str,
    key: str,
    value: str | int,
    shards: int = DEFAULT_NUM_SHARDS,
) -> DataFrame:
    """Return the JSON lines for one key in the column ``line``, reading only that key's shard."""
    lines_df = _export_table(spark, location).read(
        [str(zlib.crc32(str(value).encode()) % shards)]
    )
    return lines_df.where(get_json_object("line", f"$.{key}") == str(value)).select(
        "line"
    )


def read_history_traces(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``form_key``, ``name``, ``x`` and ``y`` of every trace in a history chart export."""
    charts = (
        _export_table(spark, location)
        .read()
        .select(inline(array(from_json("line", _HISTORY_CHART_SCHEMA))))
    )
    return charts.select("form_key", inline("data")).select(
        "form_key", "name", "x", "y"
    )


def note_sources(
    spark: SparkSession,
    location: str,
    stamps: Mapping[str, str],
    shards: int = DEFAULT_NUM_SHARDS,
) -> None:
    """Write the export's source manifest: the ``Table.stamps`` of the history that the export now reflects."""
    rows = [
        {"partition": partition, "stamp": stamp, "shards": shards}
        for partition, stamp in stamps.items()
    ]
    manifest_df = spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(_SOURCES_SCHEMA)), _SOURCES_SCHEMA
    )
    manifest_df.coalesce(1).write.parquet(f"{location}/_sources/stamps", "overwrite")


def read_source_manifest(
    spark: SparkSession, location: str, shards: int = DEFAULT_NUM_SHARDS
) -> dict[str, str]:
    """Return the stamps saved by ``note_sources`` for this shard count. Runs recovery, so only writers may call it."""
    _export_table(spark, location).recover()
    if not Location(spark, f"{location}/_sources/stamps").exists():
        return {}
    manifest_df = (
        spark.read.schema(_SOURCES_SCHEMA)
        .parquet(f"{location}/_sources/stamps")
        .where(col("shards") == shards)
    )
    return dict(manifest_df.drop("shards").collect())


def _invalidate_source_manifest(spark: SparkSession, location: str) -> None:
    """Clear the manifest before writing rows of unknown lineage, so the next refresh rebuilds the whole export."""
    if Location(spark, f"{location}/_sources").exists():
        note_sources(spark, location, {})
