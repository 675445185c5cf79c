"""Helpers for creating and configuring Spark sessions and running jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

SPARK_SETTINGS = {
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a call site for every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``settings``."""
    merged = {**SPARK_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=merged).getOrCreate()


@contextmanager
def overridden_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Like :func:`overridden_settings`, but skip keys that are already set on the session."""
    unset = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return overridden_settings(spark, unset)


def run_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func`` to each item in a thread pool so that the Spark jobs run concurrently.

    Calls must be independent of each other. They all run to completion in the caller's job group,
    after which the first failure, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        # Wrap once per item: threads must not share the same Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
