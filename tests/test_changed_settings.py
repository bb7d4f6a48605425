"""Tests for the context manager that temporarily overrides Spark session config."""

from __future__ import annotations

from contextlib import ExitStack

import pytest
from pyspark.errors import PySparkException

from waitwatch.session import changed_settings

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize("original", [None, "64m"])
@pytest.mark.parametrize(("ends_first", "remains"), [("16m", "8m"), ("8m", "16m")])
def test_overlapping_contexts_can_exit_in_any_order(
    spark, original, ends_first, remains
):
    with ExitStack() as cleanup:
        cleanup.callback(spark.conf.unset, MAX_PARTITION_BYTES_KEY)
        if original:
            spark.conf.set(MAX_PARTITION_BYTES_KEY, original)
        stacks = {size: cleanup.enter_context(ExitStack()) for size in ("16m", "8m")}
        for size, stack in stacks.items():
            stack.enter_context(
                changed_settings(spark, {MAX_PARTITION_BYTES_KEY: size})
            )
        stacks[ends_first].close()
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) == remains
        stacks[remains].close()
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) == original


def test_invalid_setting_leaves_session_config_unchanged(spark):
    settings = {
        MAX_PARTITION_BYTES_KEY: "16m",
        "spark.sql.files.minPartitionNum": "many",
        "spark.sql.files.maxPartitionNum": "9",
    }
    with pytest.raises(PySparkException), changed_settings(spark, settings):
        pass
    assert [spark.conf.get(name, None) for name in settings] == [None] * 3
