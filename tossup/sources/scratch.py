"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

What is written there outlives any executor, so a lost machine never restarts a job from its
beginning.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tossup.operators.columns import select_columns
from tossup.sources.folders import hadoop_path

_RUN_FOLDER = f"tossup-{uuid4().hex}"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under this run's scratch directory."""
    return f"{_shared_folder(spark)}/{_RUN_FOLDER}/{uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the named output's path under ``output_dir``, defaulting to a scratch directory."""
    return f"{output_dir or scratch_folder(spark)}/{name}"


def write_and_read(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet to a new path and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return select_columns(stored_df, df.columns) if partition_by else stored_df


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once, truncating its lineage and giving later joins accurate size stats."""
    return write_and_read(df, scratch_folder(df.sparkSession))


def materialize_with(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """`materialize` a DataFrame and compute named aggregates over all its rows in the same pass."""
    observation = Observation()
    return materialize(df.observe(observation, *aggregates)), observation.get


@contextmanager
def materialized_briefly(df: DataFrame) -> Iterator[DataFrame]:
    """`materialize` a DataFrame for a ``with`` block and delete its files on exit."""
    path = scratch_folder(df.sparkSession)
    try:
        yield write_and_read(df, path)
    finally:
        filesystem, scratch_path = hadoop_path(df.sparkSession, path)
        filesystem.delete(scratch_path, True)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query finishes instead of waiting for garbage collection.

    A chain of materialized steps then needs only enough shuffle disk space for its largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def release_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directory. DataFrames that read from it become unusable."""
    filesystem, scratch_path = hadoop_path(
        spark, f"{_shared_folder(spark)}/{_RUN_FOLDER}"
    )
    filesystem.delete(scratch_path, True)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tossup-"))
    return sc.getCheckpointDir()
