"""Jobs that analyze the bookmaker odds archive and compare it with the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tossup.jobs.inputs import read_fair_probabilities, read_odds_lines, read_ticks
from tossup.jobs.naming import rename_side_columns
from tossup.operators.columns import drop_all_null_columns, drop_columns
from tossup.plans import cross_market, market, odds, quality, venues
from tossup.sources.archive import read_snapshots, read_table
from tossup.sources.scratch import materialize, output_folder
from tossup.sources.sinks import publish
from tossup.spec import DEFAULT_SPEC, ContestSpec


def odds_consensus(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the mean implied probability across venues for each odds line."""
    return odds.consensus(read_odds_lines(spark, data_dir, spec))


def live_venues(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Count quotes per venue and write the odds table without spacer rows or empty venues."""
    scrapes = odds.drop_spacer_rows(read_table(spark, data_dir, "odds_scrapes"), spec)
    usage = materialize(quality.venue_usage(scrapes))
    empty_venues = [row.venue for row in usage.filter("NOT kept").collect()]
    publish(
        drop_columns(scrapes, empty_venues),
        output_folder(spark, output_dir, "live_venues"),
    )
    return usage


def venue_probabilities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return the implied probability of each valid quote.

    Also writes a wide table with one column per venue, for charting.
    """
    scrapes = odds.drop_spacer_rows(read_table(spark, data_dir, "odds_scrapes"), spec)
    all_venues = odds.venue_columns(scrapes)
    active_venues = odds.venue_columns(drop_all_null_columns(scrapes, all_venues))
    lines = odds.odds_lines(scrapes, spec).distinct()
    wide_df = odds.wide_probabilities(lines, all_venues, active_venues)
    publish(wide_df, output_folder(spark, output_dir, "venue_probabilities"))
    return odds.venue_probabilities(lines)


def fair_probabilities(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Remove the overround from each venue's quote pair by proportional normalization."""
    return rename_side_columns(read_fair_probabilities(spark, data_dir, spec), spec)


def power_fair_probabilities(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Remove the overround by the power method, which adjusts long shots more than favorites."""
    return venues.power_fair_probabilities(
        read_fair_probabilities(spark, data_dir, spec)
    )


def venue_margins(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Aggregate venue margins (overround) by week and overall."""
    return venues.venue_margins(read_fair_probabilities(spark, data_dir, spec))


def stale_quotes(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Find quotes unchanged for at least three days, which make the consensus lag."""
    return venues.stale_quotes(read_odds_lines(spark, data_dir, spec), spec)


def hedge_opportunities(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Find the cheapest way to back both sides of each contest and flag arbitrage."""
    candidates = market.tick_candidates(
        read_snapshots(spark, data_dir, market.BUYING_PRICES), spec
    )
    hedges = cross_market.hedge_opportunities(
        candidates, read_odds_lines(spark, data_dir, spec), spec
    )
    return rename_side_columns(hedges, spec)


def odds_market_asof(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """As-of join each odds line to the market price at scrape time, with a 24-hour lookback."""
    ticks = read_ticks(spark, data_dir, spec)
    return cross_market.odds_market_asof(
        read_odds_lines(spark, data_dir, spec), ticks, spec
    )


def gap_quantiles(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute weekly quantiles of the gap between odds and market price."""
    return cross_market.gap_quantiles(odds_market_asof(spark, data_dir, spec=spec))
