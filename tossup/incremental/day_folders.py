"""A day-partitioned table that supports resumable backfills and partial reruns."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tossup.sources.folders import glob_paths
from tossup.sources.versions import Version, live_versions, new_version

DayRange = tuple[date, date]

_FILL = "fill"


class DayPartitionedTable:
    """A versioned table in which each day is read from the latest write that covers it.

    A write covers either the days it has rows for or an entire date range.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def backfill(self, df: DataFrame, redo: DayRange | None = None) -> DataFrame:
        """Write missing days from ``df``, or overwrite just the ``redo`` range; return the table.

        All days are written in a single operation and committed together.
        """
        day_versions, day = self._owners(), F.col("day")
        pending_df = df.filter(
            day.between(*redo) if redo else ~day.isin(list(day_versions))
        )
        label = "{}_{}".format(*redo) if redo else _FILL
        stale = [
            v
            for v in live_versions(self._spark, self._folder)
            if v not in day_versions.values()
        ]
        with new_version(self._spark, self._folder, label, replaces=stale) as path:
            output_df = pending_df.withColumn("date", day).hint("rebalance", "date")
            output_df.write.partitionBy("date").parquet(path)
        paths = self.paths().values()
        return (
            self._spark.read.schema(df.schema).parquet(*paths) if paths else df.limit(0)
        )

    def paths(self) -> dict[date, str]:
        """Return the current partition path of each committed, non-empty day."""
        day_versions = self._owners()
        written = {
            version: self._days_with_rows(version)
            for version in set(day_versions.values())
        }
        return {
            day: f"{v.path}/date={day}"
            for day, v in day_versions.items()
            if day in written[v]
        }

    def _owners(self) -> dict[date, Version]:
        versions = live_versions(self._spark, self._folder)
        return {
            day: version for version in versions for day in self._covered_days(version)
        }

    def _covered_days(self, version: Version) -> list[date]:
        if version.label == _FILL:
            return self._days_with_rows(version)
        start, end = map(date.fromisoformat, version.label.split("_"))
        return [
            start + timedelta(days=offset) for offset in range((end - start).days + 1)
        ]

    def _days_with_rows(self, version: Version) -> list[date]:
        partition_paths = glob_paths(self._spark, f"{version.path}/date=*")
        return [date.fromisoformat(path.rsplit("=", 1)[1]) for path in partition_paths]
