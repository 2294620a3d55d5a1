"""Sinks for final results. A rerun atomically replaces the previous result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tossup.functions.names import ColumnOrName, quoted
from tossup.session import default_settings
from tossup.sources.scratch import write_and_read
from tossup.sources.versions import current_path, new_version

# Standard CSV: escape quotes by doubling them, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's _SUCCESS markers would make a superseded or partially written report look complete.
_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
# Allow Spark to coalesce a small table's range partitions even though they are cached.
_CACHE_COALESCE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def publish(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame as the folder's current Parquet version and read it back."""
    # Rebalancing avoids small files while still splitting large partitions across tasks.
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    with new_version(df.sparkSession, folder) as path:
        return write_and_read(output_df, path, partition_by)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version that `publish` wrote to a folder."""
    return spark.read.parquet(current_path(spark, folder))


def sort_rows(
    df: DataFrame, keys: Sequence[ColumnOrName], ascending: bool = True
) -> DataFrame:
    """Sort globally, with strings ordered by code point and nulls last in either direction."""
    return df.orderBy(*map(F.asc_nulls_last if ascending else F.desc_nulls_last, keys))


def publish_report(
    df: DataFrame,
    folder: str,
    sort_by: Sequence[str],
    csv_columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Publish a sorted DataFrame as both ``parquet`` and ``csv``, and read back the Parquet copy.

    In both formats, reading the files in name order yields the rows in sort order.
    ``csv_columns`` are SQL expressions for the columns of the CSV copy.

    The data is sorted once and persisted to executor disk until both writes finish, so part files
    with the same number contain the same rows. Ties in ``sort_by`` are broken by a hash, which
    lets a skewed key span several range partitions.
    """
    spark = df.sparkSession
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    sorted_df = sort_rows(df, [*sort_by, F.xxhash64(*map(quoted, hashable_cols))])
    with default_settings(spark, _CACHE_COALESCE_SETTINGS):
        sorted_df.persist(StorageLevel.DISK_ONLY)
    try:
        with new_version(spark, folder) as path:
            sorted_df.write.options(**_NO_SUCCESS_MARKER_OPTIONS).parquet(
                f"{path}/parquet"
            )
            csv_df = sorted_df.selectExpr(*csv_columns)
            csv_df.write.options(**_CSV_OPTIONS, **_NO_SUCCESS_MARKER_OPTIONS).csv(
                f"{path}/csv"
            )
    finally:
        sorted_df.unpersist()
    return spark.read.schema(df.schema).parquet(f"{path}/parquet")
