"""Streaming tables of prediction market prices and their differences from bookmaker odds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.functions.dates import from_micros, to_micros
from tossup.operators.columns import with_differences
from tossup.operators.reshape import union_by_name
from tossup.plans.market import PRICES, SERIES, TICK_ORDER
from tossup.streaming.ticks import closing_tick, aggregate_windows

GAP_WINDOW = timedelta(hours=6)
WINDOW_KEY = ("window_start", *SERIES)


def current_prices(contracts_df: DataFrame) -> DataFrame:
    """Return each contract's latest prices and observation count from `market.flatten_markets`."""
    output_cols = ("market_id", "contract_name", *PRICES)
    return (
        contracts_df.dropna(subset=["contract_id"])
        .groupBy("contract_id")
        .agg(
            F.max(F.struct("fetched_at", *TICK_ORDER, *output_cols)).alias("newest"),
            F.expr("min(fetched_at) AS first_seen"),
            F.expr("count(*) AS sightings"),
        )
        .selectExpr(
            "contract_id",
            *(f"newest.{name}" for name in output_cols),
            "first_seen",
            "newest.fetched_at AS last_seen",
            "sightings",
        )
    )


def gap_windows(
    per_second_df: DataFrame, quoted_df: DataFrame, width: timedelta = GAP_WINDOW
) -> DataFrame:
    """Compare the last odds and market price in each window that has both lines and ticks.

    ``per_second_df`` holds the market's partial aggregates from a `WindowStage`. A window retains
    all of them, because a late snapshot with no offer can make an earlier price the closing one,
    or leave ``market_yes`` null.
    """
    line = F.struct("scraped_at", "scrape_id", "row_label", "odds_prob").alias("line")
    lines_df = quoted_df.select(*SERIES, to_micros("scraped_at").alias("start"), line)
    windows_df = aggregate_windows(
        union_by_name([per_second_df, lines_df]), width, F.max("line").alias("line")
    )
    matched_df = windows_df.filter("size(parts) > 0 AND line IS NOT NULL").select(
        *SERIES,
        from_micros("start").alias("window_start"),
        closing_tick()["price"].alias("market_yes"),
        "line.odds_prob",
    )
    return with_differences(
        matched_df, {"odds_minus_market": ("odds_prob", "market_yes")}
    )
