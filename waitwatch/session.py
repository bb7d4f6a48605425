"""Spark session configuration. These settings only affect performance; results are the same with any session."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many similar small plans, which would overflow the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark's defaults assume remote storage, large inputs and hundreds of partitions. In local mode, opening files
# and listing directories is cheap, and even a few megabytes are worth parallelizing across cores.
LOCAL_MODE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}

# Dictionary-encoded Parquet strings are expanded in a shuffle, making it about four times the size
# of its input. This ratio gives partitions of roughly 250 MB.
PARTITIONS_PER_INPUT_GB = 16
MIN_CLUSTER_PARTITIONS = 200
# Above this limit, tracking shuffle blocks costs more than letting sorts spill to disk.
MAX_PARTITIONS = 200_000

# Maps (session, setting) to the original value followed by each active override, oldest first.
_ACTIVE_OVERRIDES: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_OVERRIDES_LOCK = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session and restore the previous values on exit.

    Contexts in different threads may overlap and exit in any order: the most recent active override takes precedence.
    """
    token = object()
    try:
        with _OVERRIDES_LOCK:
            for name, value in settings.items():
                _ACTIVE_OVERRIDES.setdefault(
                    (spark, name), {None: spark.conf.get(name, None)}
                )[token] = value
                spark.conf.set(name, value)
        yield
    finally:
        with _OVERRIDES_LOCK:
            for name in settings:
                overrides = _ACTIVE_OVERRIDES.get((spark, name), {})
                if token not in overrides:
                    continue
                del overrides[token]
                *earlier_values, value = overrides.values()
                if not earlier_values:
                    del _ACTIVE_OVERRIDES[spark, name]
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def apply_local_settings(spark: SparkSession) -> SparkSession:
    """In local mode, apply any ``LOCAL_MODE_SETTINGS`` that are not already set on the session."""
    if is_local_mode(spark):
        for name, value in LOCAL_MODE_SETTINGS.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
    return spark


def estimate_shuffle_partitions(input_gb: float) -> int:
    """Estimate the shuffle partition count at which each partition fits in memory, given ``input_gb`` of Parquet."""
    return min(math.ceil(input_gb * PARTITIONS_PER_INPUT_GB), MAX_PARTITIONS)


def get_session(
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
    input_gb: float | None = None,
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is given and otherwise on the spark-submit master.

    ``input_gb`` is the size of the largest input and determines the shuffle partition count. Overestimating is
    cheap, since adaptive query execution coalesces small partitions.
    """
    builder = SparkSession.builder.appName("waitwatch").config(map=DEFAULT_SETTINGS)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]")
    if local_cores is not None or input_gb is not None:
        num_partitions = max(
            estimate_shuffle_partitions(input_gb or 0),
            local_cores or MIN_CLUSTER_PARTITIONS,
        )
        builder = builder.config("spark.sql.shuffle.partitions", num_partitions)
    return apply_local_settings(builder.config(map=dict(settings or {})).getOrCreate())
