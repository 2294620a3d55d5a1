"""Jobs that produce the comparison report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tossup.incremental.report_history import ReportHistory
from tossup.jobs.inputs import load_downloads, read_feeds
from tossup.plans import report
from tossup.session import run_together
from tossup.sources.archive import read_codes, read_downloads
from tossup.sources.feed_store import deduplicate_files
from tossup.sources.scratch import materialize, output_folder
from tossup.sources.sinks import publish, publish_report
from tossup.sources.stored import KeyedTable
from tossup.spec import (
    CURRENT_RULES,
    DEFAULT_SPEC,
    LEGACY_RULES,
    ContestSpec,
    ReportRules,
)


def comparison_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    rules: ReportRules = CURRENT_RULES,
) -> DataFrame:
    """Compare the latest poll, both models, market and odds for every contest and side.

    The report is built from the archives, sorted and written as Parquet and CSV.
    """
    df = _report(read_feeds(spark, data_dir, spec), spec, rules)
    return publish_report(
        df, output_folder(spark, output_dir, "comparison_report"), report.KEY
    )


def comparison_report_legacy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build the report using the legacy rules for dates, invalid quotes and missing sides."""
    output_path = output_folder(spark, output_dir, "legacy")
    return comparison_report(
        spark, data_dir, output_path, spec=spec, rules=LEGACY_RULES
    )


def comparison_report_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    rules: ReportRules = CURRENT_RULES,
) -> DataFrame:
    """Build and write the report end to end from the six feeds' JSON, CSV and ZIP downloads."""
    df = _report(
        _load_deduplicated_feeds(spark, data_dir, output_dir, spec), spec, rules
    )
    output_path = output_folder(spark, output_dir, "comparison_report_from_files")
    return publish_report(df, output_path, report.KEY)


def report_refresh_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Upsert the contests found in the downloads into the stored report, leaving others unchanged.

    If no report is stored yet, it is first built from the archives.
    """
    output_path = output_folder(spark, output_dir, "report_refresh_merge")
    report_table = KeyedTable(spark, output_path, ["contest"])
    if not report_table.exists():
        initial_df = _report(read_feeds(spark, data_dir, spec), spec)
        report_table.upsert(initial_df.withColumn("refreshed", F.lit(False)))
    updates_df = _report(
        _load_deduplicated_feeds(spark, data_dir, output_dir, spec), spec
    )
    report_table.upsert(updates_df.withColumn("refreshed", F.lit(True)))
    return report_table.read()


def report_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    versions: tuple[int, int] | None = None,
) -> DataFrame:
    """Version each run's report and write the row and value differences between two versions.

    Unless ``versions`` specifies two stored versions, one report is built from the archives and
    one from the downloads, and both are stored and compared.
    """
    output_path = output_folder(spark, output_dir, "report_changes")
    history = ReportHistory(spark, f"{output_path}/reports")
    if versions is None:
        loaders = {
            "archives": partial(read_feeds, spark, data_dir, spec),
            "downloads": partial(
                _load_deduplicated_feeds, spark, data_dir, output_dir, spec
            ),
        }
        reports = run_together(
            spark, lambda source: materialize(_report(loaders[source](), spec)), loaders
        )
        versions = tuple(map(history.store, loaders, reports))
    return publish(history.changes(*versions), f"{output_path}/changes")


def report_join_audit(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Count each source's rows per join key to diagnose missing and duplicate report data."""
    return report.join_audit(
        report.latest_views(read_feeds(spark, data_dir, spec), spec)
    )


def _report(
    feeds: report.Feeds, spec: ContestSpec, rules: ReportRules = CURRENT_RULES
) -> DataFrame:
    return report.comparison_report(
        report.latest_views(feeds, spec, rules), spec, rules
    )


def _load_deduplicated_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None, spec: ContestSpec
) -> report.Feeds:
    """Load the downloaded feeds, excluding duplicate files."""
    store = load_downloads(spark, data_dir, output_dir, spec)
    manifest = store.manifest()
    input_files = manifest.join(
        read_downloads(spark, data_dir, manifest), "file_id", "left_semi"
    )
    unique_files = materialize(deduplicate_files(input_files))
    codes = read_codes(spark, data_dir, spec)
    return report.downloaded_feeds(
        partial(store.dated_table, files=unique_files), codes, spec
    )
