"""Jobs that process the poll and polling average archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tossup.incremental.poll_table import PollTable, get_rejected_polls
from tossup.jobs.inputs import load_downloads, read_margins, read_ticks
from tossup.jobs.naming import rename_side_columns
from tossup.operators.reshape import union_by_name
from tossup.plans import cross_market, poll_trends, polls, volume
from tossup.sources.archive import read_table
from tossup.sources.scratch import output_folder
from tossup.sources.sinks import publish
from tossup.spec import DEFAULT_SPEC, ContestSpec


def latest_polls(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the latest head-to-head poll share for each contest and candidate."""
    return polls.latest_polls(read_table(spark, data_dir, "polls"), spec)


def latest_polls_with_averages(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Join the latest polls to the latest published averages."""
    averages = read_table(spark, data_dir, "poll_averages")
    return polls.with_averages(latest_polls(spark, data_dir, spec=spec), averages, spec)


def poll_margins(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return one row per head-to-head question, with both shares and the challenger's margin."""
    return rename_side_columns(read_margins(spark, data_dir, spec), spec)


def poll_change(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the change from each pollster's previous poll in the same contest."""
    return poll_trends.poll_change(read_margins(spark, data_dir, spec))


def rolling_poll_average(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    days: int = 14,
) -> DataFrame:
    """Compute a daily rolling poll average per contest, weighted by sample size."""
    average = poll_trends.rolling_average(read_margins(spark, data_dir, spec), days)
    return rename_side_columns(average, spec)


def poll_trend(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Estimate each contest's margin and its uncertainty by filtering out polling noise."""
    return poll_trends.poll_trend(read_margins(spark, data_dir, spec))


def poll_vs_average(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute each poll's deviation from the preceding published average."""
    averages = polls.average_margins(read_table(spark, data_dir, "poll_averages"), spec)
    return poll_trends.poll_vs_average(read_margins(spark, data_dir, spec), averages)


def poll_market_reaction(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compare market prices in the day before and the day after each poll's release."""
    ticks = read_ticks(spark, data_dir, spec)
    return cross_market.poll_market_reaction(
        read_margins(spark, data_dir, spec), ticks, spec
    )


def poll_review_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of each pollster's questions for manual review."""
    return poll_trends.review_sample(read_margins(spark, data_dir, spec), size, seed)


def polling_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write weekly summaries per pollster and derive approximate distinct counts from them."""
    summaries = volume.weekly_summaries(
        read_table(spark, data_dir, "polls"), spec.time_formats
    )
    stored_df = publish(summaries, output_folder(spark, output_dir, "polling_volume"))
    return volume.polling_volume(stored_df)


def polls_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the poll table from the archive, then upsert new and corrected downloads."""
    output_path = output_folder(spark, output_dir, "polls_upsert")
    store = load_downloads(spark, data_dir, output_dir, DEFAULT_SPEC, ["polls"])
    archive_df = read_table(spark, data_dir, "polls")
    downloads_df = store.dated_table("polls")
    publish(
        get_rejected_polls(union_by_name([archive_df, downloads_df])),
        f"{output_path}/quarantine",
    )
    table = PollTable(spark, f"{output_path}/table")
    table.merge_archive(archive_df)
    table.merge_downloads(downloads_df)
    return table.read()
