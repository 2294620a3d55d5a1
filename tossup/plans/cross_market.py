"""Time-aligned comparisons of market prices with bookmaker odds and polls."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tossup.functions.dates import interval, week_start
from tossup.operators.columns import with_differences
from tossup.operators.groups import latest_row
from tossup.operators.quantiles import exact_quantiles
from tossup.operators.reshape import union_by_name, unpivot_column_groups
from tossup.operators.series import asof_join, cumulative_sums_before
from tossup.plans import odds
from tossup.plans.market import SERIES, TICK_ORDER, priced_ticks
from tossup.spec import ContestSpec

ONE_DAY = timedelta(hours=24)
GAP_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Slightly below 1 so that rounding error is not reported as arbitrage.
_ARBITRAGE_COST_THRESHOLD = 0.999999


def odds_market_asof(
    lines: DataFrame,
    ticks: DataFrame,
    spec: ContestSpec,
    tolerance: timedelta = ONE_DAY,
) -> DataFrame:
    """Join each quoted odds line to the market price as of its scrape time."""
    quoted_lines = (
        odds.consensus(odds.main_lines(lines, spec))
        .filter("venue_count > 0")
        .select("scrape_id", "row_label", "scraped_at", *SERIES, "odds_prob")
        .distinct()
    )
    prices = priced_ticks(ticks).withColumnRenamed("buy_yes", "market_yes")
    matched = asof_join(
        quoted_lines, prices, SERIES, "scraped_at", "fetched_at", tolerance
    )
    return with_differences(matched, {"odds_minus_market": ("odds_prob", "market_yes")})


def gap_quantiles(matched: DataFrame) -> DataFrame:
    """Compute exact percentiles of the gap from `odds_market_asof`, per side and week."""
    weekly = matched.withColumn("week", week_start("scraped_at"))
    return exact_quantiles(
        weekly, ["side", "week"], "odds_minus_market", GAP_PERCENTILES, band_width=0.01
    ).selectExpr("side", "week", "percentile", "observations", "lower AS gap")


def poll_market_reaction(
    margins: DataFrame,
    ticks: DataFrame,
    spec: ContestSpec,
    duration: timedelta = ONE_DAY,
) -> DataFrame:
    """Average the challenger's price over ``duration`` before and after each poll's publication.

    Both means are derived from differences of cumulative sums at three timestamps per question.
    The sums use decimals to avoid losing precision when subtracting large totals.
    """
    question_cols = ["question_id", "contest", "published_at", "margin"]
    probes = (
        margins.dropna(subset=["published_at"])
        .selectExpr(*question_cols, "explode(array(-1, 0, 1)) AS step")
        .withColumn(
            "moment", F.col("published_at") + interval(duration) * F.col("step")
        )
    )
    prices = priced_ticks(
        ticks.filter(F.col("side") == spec.challenger.name)
    ).selectExpr(
        "contest",
        "fetched_at",
        "1L AS ticks",
        "CAST(buy_yes AS decimal(16, 15)) AS price",
    )
    totals = cumulative_sums_before(probes, prices, ["contest"], "moment", "fetched_at")

    agg_exprs = []
    for period, start, end in (("before", -1, 0), ("after", 0, 1)):
        tick_count, price_sum = (
            f"sum(CASE step WHEN {end} THEN {total_col} WHEN {start} THEN -{total_col} END)"
            for total_col in ("ticks", "price")
        )
        agg_exprs += [
            f"{tick_count} AS ticks_{period}",
            f"try_divide(double({price_sum}), {tick_count}) AS price_{period}",
        ]
    return totals.groupBy(*question_cols).agg(*map(F.expr, agg_exprs))


def hedge_opportunities(
    candidates: DataFrame,
    lines: DataFrame,
    spec: ContestSpec,
    max_age: timedelta = ONE_DAY,
) -> DataFrame:
    """Find each side's cheapest current offer across `market.tick_candidates` and odds lines.

    An offer is the cost of a payout of 1 if the side wins. Offers more than ``max_age`` older than
    the contest's latest offer are excluded. Fees are ignored.
    """
    offers = union_by_name(
        [_market_offers(candidates, spec), _venue_offers(lines, spec)]
    )
    latest_seen_at = F.max("seen_at").over(Window.partitionBy("contest"))
    best_offer_exprs = [
        F.min(F.when(F.col("side") == side, F.col("offer"))).alias(role)
        for role, side in zip(("challenger", "incumbent"), spec.sides, strict=True)
    ]
    return (
        offers.dropna(subset=["contest", "cost"])
        # Pre-aggregate so that each contest has only a few offers, even with duplicate pages.
        .groupBy(*SERIES, "seen_at")
        .agg(F.expr("min(struct(cost, route)) AS offer"))
        .withColumn(
            "is_current", F.col("seen_at") >= latest_seen_at - interval(max_age)
        )
        .filter("is_current")
        .groupBy("contest")
        .agg(*best_offer_exprs)
        .filter("challenger IS NOT NULL AND incumbent IS NOT NULL")
        .selectExpr(
            "contest",
            "challenger.route AS challenger_route",
            "challenger.cost AS challenger_cost",
            "incumbent.route AS incumbent_route",
            "incumbent.cost AS incumbent_cost",
            "challenger_cost + incumbent_cost AS total_cost",
            "try_divide(challenger_cost, total_cost) AS challenger_stake",
            f"total_cost < {_ARBITRAGE_COST_THRESHOLD}D AS is_hedge",
        )
    )


def _market_offers(candidates: DataFrame, spec: ContestSpec) -> DataFrame:
    latest_ticks = latest_row(candidates, SERIES, ["fetched_at", *TICK_ORDER])
    challenger, incumbent = spec.sides
    opponent = F.when(F.col("side") == challenger, incumbent).otherwise(challenger)
    routes = {
        "market_yes": {"side": "side", "cost": "buy_yes", "seen_at": "fetched_at"},
        "market_no": {"side": opponent, "cost": "buy_no", "seen_at": "fetched_at"},
    }
    return unpivot_column_groups(latest_ticks, ["contest"], "route", routes)


def _venue_offers(lines: DataFrame, spec: ContestSpec) -> DataFrame:
    latest_lines = odds.main_lines(odds.latest_scrape(odds.quoted_lines(lines)), spec)
    return odds.venue_quotes(latest_lines).selectExpr(
        *SERIES, "venue AS route", "exact_prob AS cost", "scraped_at AS seen_at"
    )
