"""Shared scratch storage, and helpers that materialize DataFrames there as checkpoints or Parquet.

Nothing here relies on executor-local disk or memory, so losing an executor only costs its running tasks.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from waitwatch.session import changed_settings, is_local_mode

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Without this, a finished query's shuffle files stay on executor disks until garbage collection triggers cleanup.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Stager = Callable[[DataFrame], DataFrame]


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._jvm = spark._jvm

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> Iterator[str]:
        """List the directory's entries, skipping names that start with a dot or an underscore, as Spark does."""
        if not self.exists():
            return iter(())
        # Concatenate the paths in the JVM to avoid several Py4J calls per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        listing = (
            getattr(self._jvm, "scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in listing.split("\0"))
        return (name for name in names if name and not name.startswith((".", "_")))

    def newest_first(self, pattern: str) -> list[str]:
        """List the entries that match the glob ``pattern``, including hidden ones, most recently modified first."""
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        statuses = self._fs.listStatus(self._path, glob_filter) if self.exists() else ()
        return [
            status.getPath().getName()
            for status in sorted(
                statuses, key=lambda status: -status.getModificationTime()
            )
        ]

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each Spark part file in the directory."""
        part_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")("part-*")
        return [
            status.getLen() for status in self._fs.listStatus(self._path, part_filter)
        ]

    def move_to(self, location: str) -> None:
        """Move this file or directory to ``location``, which must not already exist."""
        target = getattr(self._jvm, "org.apache.hadoop.fs.Path")(location)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise OSError(f"could not move {self._path.toString()} to {location}")

    def create_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def create_scratch(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        scratch_dir = self._new_subfolder(prefix)
        self._fs.deleteOnExit(scratch_dir)
        return scratch_dir.toString()

    @contextmanager
    def borrow_scratch(self, prefix: str) -> Iterator[str]:
        """Yield a uniquely named subdirectory that is deleted when the context exits."""
        scratch_dir = self._new_subfolder(prefix)
        self._fs.deleteOnExit(scratch_dir)
        try:
            yield scratch_dir.toString()
        finally:
            self._fs.delete(scratch_dir, True)

    @contextmanager
    def safeguard(self, prefix: str) -> Iterator[str]:
        """Like ``borrow_scratch``, but keep the subdirectory on failure so that a later run can recover."""
        scratch_dir = self._new_subfolder(prefix)
        yield scratch_dir.toString()
        self._fs.delete(scratch_dir, True)

    def _new_subfolder(self, prefix: str):
        subdir = self._path.suffix(f"/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(subdir)
        return subdir


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which is used for intermediate data.

    It may be unset only in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="waitwatch-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_workspace(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return Location(spark, get_checkpoint_dir(spark)).create_scratch(
        f"waitwatch-{purpose}"
    )


def pin(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, preserving partitioning and ordering."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def _write_and_reload(rows: DataFrame, location: str) -> DataFrame:
    rows.write.mode("append").parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet.

    Unlike a checkpoint, a staged table gives the optimizer accurate size statistics and allows column pruning.
    Iterative jobs need this, because size estimates grow without bound across repeated self-joins.
    """
    return _write_and_reload(rows, create_workspace(rows.sparkSession, "stage"))


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Stager]:
    """Yield a function like ``stage`` for large intermediate results, whose tables are deleted when the context exits.

    Each step's shuffle files are cleaned up once it is written, so the job only needs disk space for its largest step.
    """
    with Location(spark, get_checkpoint_dir(spark)).borrow_scratch(
        "waitwatch-interim"
    ) as scratch_dir:

        def materialize(rows: DataFrame) -> DataFrame:
            with changed_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
                return _write_and_reload(rows, f"{scratch_dir}/{uuid.uuid4().hex}")

        yield materialize
