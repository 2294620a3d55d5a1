"""Six date-partitioned archive tables that are updated atomically as a group.

Each load creates a new version of the directory. A version contains only the modified partitions,
as ``<table>/_day=<day>/``, plus an index mapping every current partition to the version storing it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tossup.functions.dates import parse_date, parse_timestamp
from tossup.session import run_together
from tossup.sources.folders import glob_paths, read_metadata_file, replace_note
from tossup.sources.versions import live_versions, new_version

# The column from which each table's partition date is derived.
PARTITION_DATE_COLUMNS = {
    "market_snapshots": "fetched_at",
    "polls": "created_at",
    "poll_averages": "modeldate",
    "model_a_runs": "modeldate",
    "model_b_runs": "date",
    "odds_scrapes": "scraped_at",
}
# The ID of the downloaded file that a row came from, or null.
SOURCE_FILE_COLUMN = "_file_id"

_PARTITION_INDEX_FILE = "_DAYS"
_UNKNOWN_DAY_PARTITION = "unknown"

# The partitions to overwrite, and the complete set of replacement rows for them.
Change = tuple[Collection[str], DataFrame]


def partition_date(table: str) -> Column:
    """Return a row's partition date, or null if the date cannot be parsed."""
    if table == "polls":
        return parse_timestamp(PARTITION_DATE_COLUMNS[table]).cast("date")
    is_timestamp = PARTITION_DATE_COLUMNS[table].endswith("_at")
    return (
        F.col(PARTITION_DATE_COLUMNS[table]).cast("date")
        if is_timestamp
        else parse_date(PARTITION_DATE_COLUMNS[table])
    )


def partition_name(table: str) -> Column:
    """Return a row's partition value: its date as a string, or ``unknown``."""
    return F.coalesce(
        partition_date(table).cast("string"), F.lit(_UNKNOWN_DAY_PARTITION)
    )


class DailyArchives:
    """A snapshot of the archive tables as of this instance's creation or its latest commit."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._tables: dict[str, dict] = {}
        if versions := live_versions(spark, folder):
            self._tables = json.loads(
                read_metadata_file(
                    spark, f"{versions[-1].path}/{_PARTITION_INDEX_FILE}"
                )
                or "{}"
            )

    def has(self, table: str) -> bool:
        """Return whether the archive table exists."""
        return table in self._tables

    def schema(self, table: str) -> StructType:
        """Return the table's schema: its data columns followed by `SOURCE_FILE_COLUMN`."""
        return StructType.fromJson(self._tables[table]["schema"])

    def read(
        self,
        table: str,
        days: Collection[str] | None = None,
        schema: StructType | str = "",
    ) -> DataFrame:
        """Read all partitions or only the given days. Columns added later are null in older rows."""
        partitions = self._tables[table]["days"].items()
        paths = [
            f"{self._folder}/{path}"
            for day, path in partitions
            if days is None or day in days
        ]
        return self._spark.read.schema(schema or self.schema(table)).parquet(*paths)

    def change(self, changes: Mapping[str, Callable[[], Change]]) -> None:
        """Compute and write each table's changes concurrently, then commit them atomically."""
        with new_version(self._spark, self._folder, "load") as path:

            def write_partitions(table: str) -> dict:
                overwritten_days, df = changes[table]()
                partitioned_df = df.withColumn("_day", partition_name(table)).hint(
                    "rebalance", "_day"
                )
                partitioned_df.write.partitionBy("_day").parquet(f"{path}/{table}")
                existing_partitions = (
                    self._tables[table]["days"] if self.has(table) else {}
                )
                partitions = {
                    day: folder
                    for day, folder in existing_partitions.items()
                    if day not in overwritten_days
                }
                for folder in glob_paths(self._spark, f"{path}/{table}/_day=*"):
                    partitions[folder.rsplit("=", 1)[1]] = "/".join(
                        folder.split("/")[-3:]
                    )
                return {
                    "schema": df.schema.toNullable().jsonValue(),
                    "days": partitions,
                }

            updated_tables = dict(
                zip(
                    changes,
                    run_together(self._spark, write_partitions, changes),
                    strict=True,
                )
            )
            replace_note(
                self._spark,
                f"{path}/{_PARTITION_INDEX_FILE}",
                json.dumps(self._tables | updated_tables),
            )
        self._tables |= updated_tables
