"""Shared readers that derive job inputs from the tables in the input folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tossup.plans import (
    daily,
    labels,
    market,
    odds,
    polls,
    prices,
    report,
    scoring,
    venues,
)
from tossup.sources.archive import (
    read_codes,
    read_downloads,
    read_snapshots,
    read_table,
    read_tables,
)
from tossup.sources.feed_store import FeedStore
from tossup.sources.schemas import ARCHIVE_OF_FEED
from tossup.sources.scratch import output_folder
from tossup.sources.sinks import read_published
from tossup.spec import ContestSpec


def load_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    spec: ContestSpec,
    feeds: Sequence[str] | None = None,
) -> FeedStore:
    """Load new downloads into the store shared by all jobs with the same ``output_dir``."""
    store = FeedStore(spark, output_folder(spark, output_dir, "downloads"), spec)
    store.load(read_downloads(spark, data_dir, store.known_files()), feeds)
    return store


def read_feeds(spark: SparkSession, data_dir: str, spec: ContestSpec) -> report.Feeds:
    """Read the archived feeds used to build the report."""
    snapshots = read_snapshots(spark, data_dir, market.BUYING_PRICES)
    other_tables = read_tables(spark, data_dir, *report.ARCHIVES[1:])
    return report.archived_feeds(
        snapshots, *other_tables, read_codes(spark, data_dir, spec), spec
    )


def read_ticks(
    spark: SparkSession,
    data_dir: str,
    spec: ContestSpec,
    price_cols: Sequence[str] = ("buy_yes",),
) -> DataFrame:
    """Build `market.contest_ticks`, pruning prices not in ``price_cols`` at read time."""
    return market.contest_ticks(
        read_snapshots(spark, data_dir, price_cols), spec, price_cols
    )


def read_bars(spark: SparkSession, data_dir: str, spec: ContestSpec) -> DataFrame:
    """Build `prices.daily_bars` from the market archive."""
    return prices.daily_bars(read_ticks(spark, data_dir, spec, ("buy_yes", "sell_yes")))


def read_odds_lines(spark: SparkSession, data_dir: str, spec: ContestSpec) -> DataFrame:
    """Build `odds.odds_lines` from the odds archive."""
    return odds.odds_lines(read_table(spark, data_dir, "odds_scrapes"), spec)


def read_fair_probabilities(
    spark: SparkSession, data_dir: str, spec: ContestSpec
) -> DataFrame:
    """Build `venues.fair_probabilities` from the odds archive."""
    return venues.fair_probabilities(read_odds_lines(spark, data_dir, spec), spec)


def read_margins(spark: SparkSession, data_dir: str, spec: ContestSpec) -> DataFrame:
    """Build `polls.poll_margins` from the poll archive."""
    return polls.poll_margins(read_table(spark, data_dir, "polls"), spec)


def read_daily_probabilities(
    spark: SparkSession,
    data_dir: str,
    spec: ContestSpec,
    published: str | None = None,
    codes: DataFrame | None = None,
) -> DataFrame:
    """`daily.daily_probabilities` as ``published`` in a folder, or else built from the archives.

    ``codes`` stands in for the contest codes.
    """
    if published:
        return read_published(spark, published)
    table_names = ("odds_scrapes", "model_a_runs", "model_b_runs")
    scrapes, model_a, model_b = read_tables(spark, data_dir, *table_names)
    ticks = read_ticks(spark, data_dir, spec)
    lines = odds.odds_lines(scrapes, spec)
    codes = read_codes(spark, data_dir, spec) if codes is None else codes
    return daily.daily_probabilities(ticks, lines, model_a, model_b, codes, spec)


def read_comparison(
    spark: SparkSession, data_dir: str, spec: ContestSpec, published: str | None = None
) -> DataFrame:
    """Build `daily.daily_comparison` from `read_daily_probabilities`."""
    return daily.daily_comparison(
        read_daily_probabilities(spark, data_dir, spec, published)
    )


def read_called_contests(
    spark: SparkSession, data_dir: str, spec: ContestSpec
) -> DataFrame:
    """Build `scoring.called_contests` from the outcomes table."""
    return scoring.called_contests(read_table(spark, data_dir, "outcomes"), spec)


def read_cases(
    spark: SparkSession, data_dir: str, spec: ContestSpec, published: str | None = None
) -> DataFrame:
    """Build `scoring.complete_cases` from `read_daily_probabilities`."""
    comparison = read_comparison(spark, data_dir, spec, published)
    return scoring.complete_cases(
        comparison, read_called_contests(spark, data_dir, spec)
    )


def read_labels(
    spark: SparkSession, data_dir: str, spec: ContestSpec
) -> tuple[DataFrame, DataFrame]:
    """Return `labels.repaired_labels` for the archives, and the market's distinct contests."""
    codes = read_codes(spark, data_dir, spec)
    table_names = {
        feed: table for feed, table in ARCHIVE_OF_FEED.items() if feed != "market"
    }
    feeds = dict(
        zip(
            table_names,
            read_tables(spark, data_dir, *table_names.values()),
            strict=True,
        )
    )
    contracts = market.labeled_contracts(read_snapshots(spark, data_dir, ()), spec, ())
    return (
        labels.repaired_labels(feeds, codes, spec),
        contracts.select("contest").distinct(),
    )
