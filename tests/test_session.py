"""Tests for scoped Spark settings and concurrent execution."""

from __future__ import annotations

import pytest

from footwatch.session import default_settings, overridden_settings, run_concurrently

SESSION_CONFIG_KEY = "spark.sql.shuffle.partitions"
UNSET_CONFIG_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize(
    ("scope", "partitions"), [(default_settings, "8"), (overridden_settings, "3")]
)
def test_settings_are_restored_after_exception(spark, scope, partitions):
    def get_current_settings() -> tuple:
        return spark.conf.get(SESSION_CONFIG_KEY), spark.conf.get(
            UNSET_CONFIG_KEY, None
        )

    with pytest.raises(OSError), scope(
        spark, {SESSION_CONFIG_KEY: "3", UNSET_CONFIG_KEY: "1m"}
    ):
        assert get_current_settings() == (partitions, "1m")
        raise OSError
    assert get_current_settings() == ("8", None)


def test_run_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "monitor")
    results = run_concurrently(
        spark, lambda item: (item, sc.getLocalProperty("owner")), "ab"
    )
    assert results == [("a", "monitor"), ("b", "monitor")]


def test_run_concurrently_raises_after_remaining_steps_finish(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda item: finished.append(1 / item), [0, 1, 2])
    assert sorted(finished) == [0.5, 1]
