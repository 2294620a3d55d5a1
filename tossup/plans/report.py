"""Build the comparison report by joining market contracts to each source's latest data."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.operators.columns import with_differences
from tossup.operators.joins import multi_source_join, opposite_side_value
from tossup.operators.reshape import union_by_name
from tossup.plans import market, models, odds, polls
from tossup.spec import CURRENT_RULES, ContestSpec, ReportRules

ARCHIVES = ("market_snapshots", "odds_scrapes", "polls", "model_a_runs", "model_b_runs")
KEY = ("contest", "side")
VIEWS = (
    "latest_poll_pct",
    "poll_end_date",
    "model_a_prob",
    "model_b_prob",
    "market_yes",
    "market_opp_no",
    "odds_prob",
)


class Feeds(NamedTuple):
    """All input feeds, loaded from either archives or downloads.

    ``contracts`` follows `market.labeled_contracts`, ``lines`` follows `odds.odds_lines`, and the
    other tables keep their source schemas.
    """

    contracts: DataFrame
    lines: DataFrame
    polls: DataFrame
    model_a_runs: DataFrame
    model_b_runs: DataFrame
    contest_codes: DataFrame


class LatestViews(NamedTuple):
    """Each source's latest rows by contest and side. Any source may contain duplicate keys."""

    market: DataFrame
    odds: DataFrame
    poll: DataFrame
    model_a: DataFrame
    model_b: DataFrame


def archived_feeds(
    snapshots: DataFrame,
    scrapes: DataFrame,
    poll_rows: DataFrame,
    model_a_runs: DataFrame,
    model_b_runs: DataFrame,
    contest_codes: DataFrame,
    spec: ContestSpec,
) -> Feeds:
    """Build `Feeds` from the `ARCHIVES` tables, which may be streaming DataFrames."""
    contracts = market.labeled_contracts(snapshots, spec, market.BUYING_PRICES)
    lines = odds.odds_lines(scrapes, spec)
    return Feeds(contracts, lines, poll_rows, model_a_runs, model_b_runs, contest_codes)


def downloaded_feeds(
    read_feed: Callable[[str], DataFrame], contest_codes: DataFrame, spec: ContestSpec
) -> Feeds:
    """Build `Feeds` from each feed's loaded rows, treating each file as one snapshot or scrape."""
    contracts = read_feed("market").selectExpr(
        "*", "file_id AS snapshot_id", "landed_at AS fetched_at"
    )
    lines = read_feed("odds").selectExpr(
        "file_id AS scrape_id",
        "landed_at AS scraped_at",
        "CAST(NULL AS int) AS row_label",
        "state",
        "answer",
        "extras.name AS venues",
        "extras.value AS quotes",
    )
    return Feeds(
        contracts=market.with_side(market.with_contest(contracts, spec), spec),
        lines=odds.label_lines(lines, spec),
        polls=read_feed("polls"),
        model_a_runs=read_feed("model_a"),
        model_b_runs=read_feed("model_b"),
        contest_codes=contest_codes,
    )


def gap_columns(market_price_col: str) -> dict[str, tuple[str, str]]:
    """Map each reported difference column to the pair of source columns it compares."""
    return {
        "odds_minus_market": ("odds_prob", market_price_col),
        "model_a_minus_market": ("model_a_prob", market_price_col),
        "model_a_minus_odds": ("model_a_prob", "odds_prob"),
        "model_a_minus_model_b": ("model_a_prob", "model_b_prob"),
    }


def latest_views(
    feeds: Feeds, spec: ContestSpec, rules: ReportRules = CURRENT_RULES
) -> LatestViews:
    """Reduce each feed's history to its latest rows, so only those are joined or parsed."""
    prices = market.market_prices(
        feeds.contracts, rules.null_price, market.BUYING_PRICES
    )
    return LatestViews(
        market=market.latest_snapshot(prices),
        odds=odds.consensus(odds.latest_scrape(feeds.lines), rules.coerce_quotes),
        poll=polls.latest_polls(feeds.polls, spec),
        model_a=models.two_sided_model(feeds.model_a_runs, spec, rules.text_dates),
        model_b=models.latest_forecasts(feeds.model_b_runs, feeds.contest_codes, spec),
    )


def joined_views(
    views: LatestViews, spec: ContestSpec, rules: ReportRules = CURRENT_RULES
) -> DataFrame:
    """Join market contracts to the other sources, with one row per combination of matches."""
    prices = opposite_side_value(
        views.market, ["contest"], spec.sides, "buy_no", "market_opp_no"
    )
    joined = multi_source_join(
        prices.selectExpr(*KEY, "buy_yes AS market_yes", "market_opp_no"),
        [
            views.poll.select(*KEY, "latest_poll_pct", "poll_end_date"),
            views.model_a.select(*KEY, "model_a_prob"),
            views.model_b.select(*KEY, "model_b_prob"),
            views.odds.select(*KEY, "odds_prob"),
        ],
        KEY,
        null_safe=["side"] if rules.match_null_sides else [],
    )
    return joined.select(*KEY, *VIEWS)


def comparison_report(
    views: LatestViews, spec: ContestSpec, rules: ReportRules = CURRENT_RULES
) -> DataFrame:
    """Extend `joined_views` with the differences between sources."""
    return with_differences(joined_views(views, spec, rules), gap_columns("market_yes"))


def join_audit(views: LatestViews) -> DataFrame:
    """Audit join fan-out by counting each source's rows and the resulting report rows per key."""
    sources = views._asdict()
    tagged = union_by_name(
        df.select(*KEY, F.lit(name).alias("source")) for name, df in sources.items()
    )
    fanout_sql = " * ".join(
        f"greatest({name}_rows, 1)" for name in sources if name != "market"
    )
    return (
        tagged.dropna(subset=KEY)
        .groupBy(*KEY)
        .agg(
            *(F.expr(f"count_if(source = '{name}') AS {name}_rows") for name in sources)
        )
        .selectExpr("*", f"market_rows * {fanout_sql} AS report_rows")
    )
