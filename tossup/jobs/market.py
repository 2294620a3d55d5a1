"""Jobs that process the prediction market archive."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tossup.incremental.tick_history import PriceHistory
from tossup.jobs.inputs import read_bars, read_ticks
from tossup.plans import market, prices
from tossup.sources.archive import read_snapshots, read_table
from tossup.sources.scratch import output_folder
from tossup.spec import DEFAULT_SPEC, ContestSpec


def flatten_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the market feed to one row per contract, including unrelated markets."""
    return market.flatten_markets(read_table(spark, data_dir, "market_snapshots"))


def market_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    null_price: float | None = 0.0,
) -> DataFrame:
    """Return contest-winner contracts per snapshot, filling missing offers with ``null_price``."""
    contracts = market.labeled_contracts(
        read_table(spark, data_dir, "market_snapshots"), spec
    )
    return market.market_prices(contracts, null_price)


def contest_ticks(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return a cleaned price series with one tick per contest, main side and timestamp."""
    return read_ticks(spark, data_dir, spec, market.PRICES)


def market_daily_bars(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute daily open, high, low and close (OHLC) bars per contest and side."""
    return read_bars(spark, data_dir, spec)


def time_weighted_prices(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the daily time-weighted average price, which is not biased by bursts of fetches."""
    return prices.time_weighted_prices(read_ticks(spark, data_dir, spec))


def cheapest_position(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Select the cheaper of a side's Yes share and its opponent's No share at each tick."""
    return prices.cheapest_position(
        read_ticks(spark, data_dir, spec, market.BUYING_PRICES), spec
    )


def price_change_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    loads: int = 2,
) -> DataFrame:
    """Store the price history with a validity interval for each price (SCD Type 2).

    The archive is merged into the stored history in ``loads`` batches of equal duration.
    """
    snapshots = read_snapshots(spark, data_dir, market.BUYING_PRICES)
    history = PriceHistory(
        spark, output_folder(spark, output_dir, "price_change_history")
    )
    for batch_df in _split_by_time_range(snapshots, loads):
        history.merge(market.tick_candidates(batch_df, spec))
    return history.read()


def _split_by_time_range(snapshots: DataFrame, count: int) -> list[DataFrame]:
    min_ts, max_ts = snapshots.selectExpr("min(fetched_at)", "max(fetched_at)").first()
    if min_ts is None:
        return [snapshots]
    cutoffs = [min_ts + (max_ts - min_ts) * i / count for i in range(1, count)]
    cutoff_predicates = [
        F.expr(f"fetched_at >= TIMESTAMP_NTZ '{cutoff}'") for cutoff in cutoffs
    ]
    bounds = pairwise([F.lit(True), *cutoff_predicates, F.lit(False)])
    return [snapshots.filter(start & ~end) for start, end in bounds]
