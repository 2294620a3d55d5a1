"""Market price series summaries. All functions take the output of `market.contest_ticks`."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.functions.dates import interval, seconds_between
from tossup.operators.joins import opposite_side_value
from tossup.operators.series import runs_of_equal_values, with_next
from tossup.plans.market import SERIES, priced_ticks
from tossup.spec import ContestSpec

MAX_PRICE_AGE = timedelta(hours=48)


def daily_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate Yes prices into OHLC bars per contest, side and day."""
    return (
        ticks.filter("buy_yes IS NOT NULL")
        .groupBy(*SERIES, F.expr("date(fetched_at) AS day"))
        .agg(
            F.expr("min_by(buy_yes, fetched_at) AS open_price"),
            F.expr("max(buy_yes) AS high_price"),
            F.expr("min(buy_yes) AS low_price"),
            F.expr("max_by(buy_yes, fetched_at) AS close_price"),
            F.expr("avg(sell_yes) AS mean_bid"),
            F.expr("count(*) AS ticks"),
        )
    )


def time_weighted_prices(
    ticks: DataFrame, max_price_age: timedelta = MAX_PRICE_AGE
) -> DataFrame:
    """Compute the daily time-weighted average Yes price.

    Each price is valid until the next one, for at most ``max_price_age``.
    """
    ticks_with_next = with_next(
        priced_ticks(ticks), SERIES, "fetched_at", {"next_at": "fetched_at"}
    )
    valid_until = F.least("next_at", F.col("fetched_at") + interval(max_price_age))
    overlap_seconds = seconds_between(
        F.expr("greatest(fetched_at, CAST(day AS timestamp_ntz))"),
        F.expr("least(stands_until, CAST(day + 1 AS timestamp_ntz))"),
    )
    return (
        ticks_with_next.withColumn("stands_until", valid_until)
        .selectExpr(
            "*",
            "date(fetched_at) AS first_day",
            "date(stands_until - INTERVAL 1 MICROSECOND) AS last_day",
        )
        .selectExpr(
            "*", "explode(sequence(0, datediff(last_day, first_day))) AS days_later"
        )
        .selectExpr("*", "first_day + days_later AS day")
        .withColumn("seconds", overlap_seconds)
        .groupBy(*SERIES, "day")
        .agg(
            F.expr("least(sum(seconds), 86400) AS covered_seconds"),
            F.expr("sum(seconds * buy_yes) / sum(seconds) AS mean_price"),
        )
    )


def cheapest_position(ticks: DataFrame, spec: ContestSpec) -> DataFrame:
    """Select the cheaper of a side's Yes share and its opponent's No share at each tick."""
    paired = opposite_side_value(
        ticks, ["fetched_at", "contest"], spec.sides, "buy_no", "opp_no"
    )
    return paired.selectExpr(
        *SERIES,
        "fetched_at",
        "buy_yes",
        "opp_no",
        "least(buy_yes, opp_no) AS cost",
        "CASE cost WHEN buy_yes THEN 'yes' WHEN opp_no THEN 'opposite_no' END AS route",
    )


def price_periods(ticks: DataFrame) -> DataFrame:
    """Collapse ticks into intervals where both buy prices are constant; the last is open-ended."""
    periods = runs_of_equal_values(ticks, SERIES, ["fetched_at"], ["buy_yes", "buy_no"])
    return periods.selectExpr(
        *SERIES,
        "run_start AS valid_from",
        "next_start AS valid_to",
        "buy_yes",
        "buy_no",
        "run_rows AS ticks",
    )
