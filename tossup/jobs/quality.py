"""Data quality jobs that validate the feeds before they are compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tossup.jobs.inputs import read_labels
from tossup.operators.reshape import union_by_name
from tossup.plans import labels, quality, validation
from tossup.session import run_together
from tossup.sources.archive import read_table, read_tables
from tossup.sources.scratch import output_folder, write_and_read
from tossup.sources.versions import new_version
from tossup.spec import DEFAULT_SPEC, ContestSpec


def feed_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the archives, count failures per rule and write valid and invalid rows separately.

    Each table is partitioned into ``verdict=clean`` and ``verdict=quarantine``.
    """
    with new_version(
        spark, output_folder(spark, output_dir, "feed_validation")
    ) as output_path:

        def validate_table(name: str) -> DataFrame:
            df = read_table(spark, data_dir, name)
            rules = validation.row_rules(name, df)
            checked_df = validation.check_rows(df, rules)
            stored_df = write_and_read(
                checked_df, f"{output_path}/{name}", partition_by=["verdict"]
            )
            return validation.rule_totals(stored_df, name, rules)

        return union_by_name(
            run_together(spark, validate_table, validation.CHECKED_TABLES)
        )


def parse_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct date string in the feeds and flag those that fail to parse."""
    tables = read_tables(spark, data_dir, *quality.DATE_COLUMNS)
    return quality.feed_dates(dict(zip(quality.DATE_COLUMNS, tables, strict=True)))


def coerced_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lenient coercion with strict parsing for each quote string."""
    return quality.coerced_quotes(read_table(spark, data_dir, "odds_scrapes"))


def question_matchups(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """List each poll question's matchup, flagging those that qualify only due to duplicate rows."""
    return quality.question_matchups(read_table(spark, data_dir, "polls"), spec)


def stale_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases where sorting model A's dates lexicographically would select a stale run."""
    return quality.stale_model_runs(read_table(spark, data_dir, "model_a_runs"))


def label_crosswalk(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Map each feed's raw contest labels to repaired labels and flag those with no market match."""
    return labels.label_crosswalk(*read_labels(spark, data_dir, spec))


def label_match_suggestions(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Suggest the most likely market contest for each unmatched label, to help write new rules."""
    return labels.match_suggestions(*read_labels(spark, data_dir, spec))
