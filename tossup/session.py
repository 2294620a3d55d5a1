"""SparkSession setup, with helpers for temporary configuration and concurrent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance and what the session exposes, never query results.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value from spark-submit."""
    builder = SparkSession.builder.appName("tossup")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily restrict automatic broadcast joins to those AQE picks from runtime statistics.

    Static size estimates use compressed file sizes and count an exploded array as one row, so
    Spark can estimate millions of rows at only a few megabytes.
    """
    threshold = spark.conf.get(_BROADCAST_THRESHOLD_KEY)
    with default_settings(
        spark,
        dict.fromkeys(
            [_BROADCAST_THRESHOLD_KEY, _AQE_BROADCAST_THRESHOLD_KEY], threshold
        ),
    ):
        spark.conf.set(_BROADCAST_THRESHOLD_KEY, "-1")
        try:
            yield
        finally:
            spark.conf.set(_BROADCAST_THRESHOLD_KEY, threshold)


def run_together(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently and return results in input order.

    The actions inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
