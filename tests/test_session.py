from __future__ import annotations

from waitwatch.session import (
    MAX_PARTITIONS,
    LOCAL_MODE_SETTINGS,
    estimate_shuffle_partitions,
    apply_local_settings,
)


def test_local_settings_apply_only_to_unset_keys(spark):
    explicit_key, unset_key, *_ = LOCAL_MODE_SETTINGS
    session = spark.newSession()
    session.conf.set(explicit_key, "12345")
    session.conf.unset(unset_key)
    apply_local_settings(session)
    assert (session.conf.get(explicit_key), session.conf.get(unset_key)) == (
        "12345",
        LOCAL_MODE_SETTINGS[unset_key],
    )


def test_shuffle_partitions_scale_with_input_size_up_to_max():
    assert (
        estimate_shuffle_partitions(10)
        < estimate_shuffle_partitions(1000)
        < estimate_shuffle_partitions(100_000)
        == MAX_PARTITIONS
    )
