"""Read a directory tree of many small files, one row per file, without listing them on the driver."""

from __future__ import annotations

import fnmatch
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    count,
    count_if,
    lit,
    regexp_replace,
    replace,
    url_decode,
)

from waitwatch.operators.keyed import union_by_name
from waitwatch.operators.observed import materialize_with_metrics
from waitwatch.storage import Location, stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILES_PER_TASK = 10_000
FOLDERS_PER_TASK = 10
_FILES_PER_BATCH = 256
_ENTRIES_SCHEMA = pa.schema({"path": pa.string(), "is_folder": pa.bool_()})


def _repartition_by_count(
    df: DataFrame, num_rows: int, rows_per_task: int
) -> DataFrame:
    """Repartition by path, using all cores if there are enough rows and adding tasks for large inputs."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(num_rows // rows_per_task + 1, min(num_rows, num_cores)), "path"
    )


def _read_files_recursively(
    spark: SparkSession, filesystem: fs.FileSystem, root: str, pattern: str
) -> DataFrame:
    """Return each file's ``path`` relative to ``root`` and its ``content``. Executors list directories breadth-first."""

    def should_include(entry: fs.FileInfo) -> bool:
        matches = (
            fnmatch.fnmatchcase(entry.base_name, pattern)
            if entry.is_file
            else entry.type == fs.FileType.Directory
        )
        return matches and not entry.base_name.startswith((".", "_"))

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for directory in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            included = filter(
                should_include,
                filesystem.get_file_info(fs.FileSelector(root + directory)),
            )
            entries = [
                {
                    "path": f"{directory}/{entry.base_name}",
                    "is_folder": not entry.is_file,
                }
                for entry in included
            ]
            yield pa.RecordBatch.from_pylist(entries, _ENTRIES_SCHEMA)

    def read_bytes(path: str) -> bytes:
        with filesystem.open_input_stream(root + path, compression=None) as file:
            return file.read()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FILES_PER_BATCH):
                paths = batch["path"].slice(start, _FILES_PER_BATCH)
                yield pa.record_batch(
                    {
                        "path": paths,
                        "content": pa.array(map(read_bytes, paths.to_pylist())),
                    }
                )

    dirs_df = spark.range(1, numPartitions=1).select(lit("").alias("path"))
    num_dirs = 1
    file_dfs = []
    num_files = 0
    while num_dirs:
        listing_df = dirs_df.mapInArrow(
            list_directories, "path string, is_folder boolean"
        )
        level_df, metrics = materialize_with_metrics(
            stage, listing_df, entries=count("*"), folders=count_if("is_folder")
        )
        file_dfs.append(level_df.filter("NOT is_folder"))
        num_dirs = metrics["folders"]
        num_files = num_files + metrics["entries"] - metrics["folders"]
        dirs_df = _repartition_by_count(
            level_df.filter("is_folder"), num_dirs, FOLDERS_PER_TASK
        )
    return _repartition_by_count(
        union_by_name(*file_dfs), num_files, FILES_PER_TASK
    ).mapInArrow(read_files, "path string, content binary")


def _indexed(spark: SparkSession, location: str, pattern: str) -> DataFrame:
    """Read each ``file`` and its ``content`` with Spark's binaryFile source, which keeps its file index on the driver."""
    scan_df = spark.read.load(
        location, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    jvm = spark._jvm
    non_empty_df = scan_df.selectExpr("path AS file", "content")
    # The reader skips empty files. Keep the file list in the JVM, since Python would fetch the names one at a time.
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uris_jdf = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    decoded_uri = url_decode(replace("value", lit("+"), lit("%2B")))
    all_files_df = DataFrame(uris_jdf, spark).select(
        regexp_replace(decoded_uri, "^([^/]+:)///", "$1/").alias("file")
    )
    return non_empty_df.union(
        all_files_df.join(non_empty_df, "file", "left_anti").withColumn(
            "content", lit(b"")
        )
    )


def read_whole_files(
    spark: SparkSession, location: str, pattern: str = "[!._]*"
) -> DataFrame:
    """Recursively read files whose names match the glob ``pattern`` as ``file`` and ``content``, including empty files.

    Hidden files and directories are skipped. Each directory is listed by one task, so split very large file sets across
    several directories. Falls back to Spark's reader only if Arrow cannot open the file system.
    """
    base_uri = Location(spark, location).qualified().rstrip("/")
    try:
        filesystem, root = fs.FileSystem.from_uri(quote(base_uri, safe="/:@"))
    except (pa.ArrowException, OSError):
        return _indexed(spark, location, pattern)
    return _read_files_recursively(spark, filesystem, root, pattern).select(
        concat(lit(base_uri), "path").alias("file"), "content"
    )
