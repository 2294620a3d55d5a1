"""Versioned report storage and diffs between any two versions."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tossup.operators.reshape import unpivot_column_groups
from tossup.plans.report import KEY
from tossup.sources.scratch import materialize_with
from tossup.sources.versions import live_versions, new_version


class ReportHistory:
    """Stores each run's report as an immutable, numbered version."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def store(self, run_name: str, report: DataFrame) -> int:
        """Store a report and return its version, reusing one with the same run name and rows."""
        if not re.fullmatch(r"\w+", run_name, re.ASCII):
            raise ValueError(f"a run's name must be one plain word, not {run_name!r}")
        row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20, 0)")
        report, metrics = materialize_with(report, F.sum(row_hash).alias("fingerprint"))
        label = f"{run_name}-{int(metrics['fingerprint'] or 0) % 2**64:016x}"
        if label not in self.versions().values():
            with new_version(self._spark, self._folder, label) as path:
                report.write.parquet(path)
        return next(number for number, name in self.versions().items() if name == label)

    def versions(self) -> dict[int, str]:
        """Map each version number to its label: the run name and content fingerprint."""
        return {v.number: v.label for v in live_versions(self._spark, self._folder)}

    def read(self, version: int) -> DataFrame:
        """Read the given version of the report."""
        for stored_version in live_versions(self._spark, self._folder):
            if stored_version.number == version:
                return self._spark.read.parquet(stored_version.path)
        raise LookupError(f"{self._folder} has no version {version}")

    def changes(self, old_version: int, new_version: int) -> DataFrame:
        """Compare two versions using `diff_reports`."""
        return diff_reports(self.read(old_version), self.read(new_version))


def diff_reports(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per key and field whose distinct non-null values differ between two reports.

    Keys may repeat, so each report has a set of values per key and field, summarized by its count
    and maximum. Sets are compared by grouping on their values and are never collected.
    """
    null_double = F.lit(None).cast("double")
    null_string = F.lit(None).cast("string")
    fields = {
        name: (
            {"value": null_double, "text": name}
            if dtype == "string"
            else {"value": name, "text": null_string}
        )
        for name, dtype in old_df.dtypes
        if name not in KEY
    }
    combined_df = old_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
    has_value = "(value IS NOT NULL OR text IS NOT NULL)"
    side_aggregates = (
        F.expr(template.format(side))
        for side in ("old", "new")
        for template in (
            "bool_or(in_{0}) AS has_{0}",
            f"count_if(in_{{0}} AND {has_value}) AS {{0}}_count",
            "max(if(in_{0}, value, NULL)) AS {0}_value",
            "max(if(in_{0}, text, NULL)) AS {0}_text",
        )
    )
    return (
        unpivot_column_groups(combined_df, [*KEY, "is_new"], "field", fields)
        .groupBy(*KEY, "field", "value", "text")
        .agg(
            F.expr("bool_or(NOT is_new) AS in_old"), F.expr("bool_or(is_new) AS in_new")
        )
        .groupBy(*KEY, "field")
        .agg(
            F.expr(f"bool_or({has_value} AND in_old != in_new) AS differs"),
            *side_aggregates,
        )
        .filter("differs")
        .selectExpr(
            *KEY,
            "field",
            """CASE WHEN NOT has_old THEN 'line_added' WHEN NOT has_new THEN 'line_removed'
                    WHEN old_count = 0 THEN 'filled' WHEN new_count = 0 THEN 'emptied'
                    ELSE 'moved' END AS change""",
            *[
                "old_count",
                "new_count",
                "old_value",
                "new_value",
                "old_text",
                "new_text",
            ],
            "new_value - old_value AS delta",
        )
    )
