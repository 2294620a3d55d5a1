"""Jobs that align all four sources by day and analyze their differences.

Each job builds the daily table from the archives, unless ``published`` points to the output
directory of `daily_probabilities`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tossup.incremental.day_folders import DayPartitionedTable
from tossup.jobs.inputs import read_comparison, read_daily_probabilities
from tossup.learning.majority import simulate_win_probabilities
from tossup.plans import disagreement, outlook
from tossup.sources.archive import read_table
from tossup.sources.scratch import output_folder
from tossup.sources.sinks import publish
from tossup.spec import DEFAULT_SPEC, ContestSpec


def daily_probabilities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write each source's daily challenger win probability, partitioned by source and day."""
    folder = output_folder(spark, output_dir, "daily_probabilities")
    return publish(
        read_daily_probabilities(spark, data_dir, spec),
        folder,
        partition_by=["source", "day"],
    )


def daily_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    redo: tuple[str, str] | None = None,
    published: str | None = None,
) -> DataFrame:
    """Backfill the comparison as of the end of each past day, partitioned by day.

    Completed days are skipped, so an interrupted run can resume. To overwrite a date range instead,
    set ``redo`` to its inclusive start and end dates in ``yyyy-MM-dd`` format.
    """
    table = DayPartitionedTable(
        spark, output_folder(spark, output_dir, "daily_comparison")
    )
    date_range = (
        (date.fromisoformat(redo[0]), date.fromisoformat(redo[1])) if redo else None
    )
    return table.backfill(read_comparison(spark, data_dir, spec, published), date_range)


def top_disagreements(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    count: int = 10,
    published: str | None = None,
) -> DataFrame:
    """Return the contests with the largest disagreement for each day and pair of sources."""
    return disagreement.top_disagreements(
        read_comparison(spark, data_dir, spec, published), count
    )


def disagreement_spells(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    least_gap: float = 0.10,
    published: str | None = None,
) -> DataFrame:
    """Find streaks of days with a large probability gap between model A and the market."""
    comparison = read_comparison(spark, data_dir, spec, published)
    return disagreement.disagreement_spells(comparison, least_gap)


def favorite_flips(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    published: str | None = None,
) -> DataFrame:
    """Find the days on which a source's favorite in a contest changed."""
    return disagreement.favorite_flips(
        read_daily_probabilities(spark, data_dir, spec, published), spec
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    published: str | None = None,
) -> DataFrame:
    """Report missing, incomplete or stale sources for each contest."""
    return disagreement.source_freshness(
        read_daily_probabilities(spark, data_dir, spec, published)
    )


def source_lead_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    max_lag: int = 7,
    published: str | None = None,
) -> DataFrame:
    """Measure lead-lag relationships between sources by cross-correlating their daily changes."""
    return disagreement.source_lead_lag(
        read_daily_probabilities(spark, data_dir, spec, published), max_lag
    )


def expected_electors(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    published: str | None = None,
) -> DataFrame:
    """Aggregate win probabilities into the challenger's expected electors per source and day."""
    outcomes = read_table(spark, data_dir, "outcomes")
    return outlook.expected_electors(
        read_comparison(spark, data_dir, spec, published), outcomes
    )


def overall_win_chance(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    published: str | None = None,
    correlations: tuple[float, ...] = (0.0, 0.5),
) -> DataFrame:
    """Estimate the probability of an electoral majority per source and day.

    The default ``correlations`` cover both independent and correlated contests.
    """
    comparison = read_comparison(spark, data_dir, spec, published)
    probabilities = outlook.probabilities_with_electors(
        comparison, read_table(spark, data_dir, "outcomes")
    )
    return simulate_win_probabilities(probabilities, correlations)


def tipping_point(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    published: str | None = None,
) -> DataFrame:
    """Return the election's tipping-point contest for each source and day."""
    outcomes = read_table(spark, data_dir, "outcomes")
    return outlook.tipping_point(
        read_comparison(spark, data_dir, spec, published), outcomes
    )


def contest_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    published: str | None = None,
) -> DataFrame:
    """Rate contests from toss-up to safe using all sources' latest forecasts, for map coloring."""
    return outlook.contest_ratings(
        read_daily_probabilities(spark, data_dir, spec, published), spec
    )
