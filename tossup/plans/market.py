"""Flatten nested prediction market snapshots into prices labeled by contest and side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tossup.functions.numbers import nan_to_null
from tossup.functions.text import extract_between, replace_chain, strip_whitespace
from tossup.operators.columns import fill_nulls, select_columns, with_costly_column
from tossup.operators.filters import filter_contains
from tossup.operators.groups import latest_row, latest_rows
from tossup.operators.reshape import flatten_nested
from tossup.sources.schemas import PRICE_FIELDS, TABLES
from tossup.spec import ContestSpec

PRICES = tuple(PRICE_FIELDS)
BUYING_PRICES = ("buy_yes", "buy_no")
SERIES = ("contest", "side")
SNAPSHOT_ORDER = ("fetched_at", "snapshot_id")

# Tie-breakers for ticks with the same timestamp; the row with the highest values is kept.
TICK_ORDER = ("snapshot_id", "market_pos", "contract_pos")


def explode_markets(snapshots: DataFrame) -> DataFrame:
    """Explode each snapshot into one row per market, leaving contracts nested."""
    feed = select_columns(
        snapshots, list(TABLES["market_snapshots"]), "the market feed"
    )
    fields = {"market_id": "id", "market_name": "name", "contracts": "contracts"}
    return flatten_nested(feed, "markets", "market_pos", fields)


def explode_contracts(markets: DataFrame, prices: Sequence[str] = PRICES) -> DataFrame:
    """Explode `explode_markets` output into one row per contract; missing prices are null."""
    fields = {
        "contract_id": "id",
        "contract_name": "name",
        **{p: PRICE_FIELDS[p] for p in prices},
    }
    contracts = flatten_nested(markets, "contracts", "contract_pos", fields)
    return contracts.withColumns({price: nan_to_null(price) for price in prices})


def flatten_markets(snapshots: DataFrame) -> DataFrame:
    """Flatten each snapshot into one row per contract, without filtering markets."""
    return explode_contracts(explode_markets(snapshots)).selectExpr(
        *TICK_ORDER,
        "fetched_at",
        "market_id",
        "market_name",
        "contract_id",
        "contract_name",
        *PRICES,
    )


def with_contest(markets: DataFrame, spec: ContestSpec) -> DataFrame:
    """Filter to contest-winner markets and extract ``contest`` from the market name."""
    normalized = filter_contains(
        markets, "market_name", spec.market_markers
    ).withColumn("market_name", replace_chain("market_name", spec.market_name_rules))
    contest = extract_between("market_name", spec.contest_start, spec.contest_end)
    return with_costly_column(normalized, "contest", strip_whitespace(contest))


def with_side(contracts: DataFrame, spec: ContestSpec) -> DataFrame:
    """Add a ``side`` column derived from the contract name."""

    def normalize_name(name: Column) -> Column:
        return strip_whitespace(replace_chain(name, spec.market_side_rules))

    # Fast path: nearly all names equal a label, whose normalization Spark can constant-fold.
    name = F.col("contract_name")
    side = normalize_name(name)
    for label, _ in spec.market_side_rules:
        side = F.when(name == label, normalize_name(F.lit(label))).otherwise(side)
    return contracts.withColumn("side", side)


def labeled_contracts(
    snapshots: DataFrame, spec: ContestSpec, prices: Sequence[str] = PRICES
) -> DataFrame:
    """Return labeled contest-winner contracts, parsing each market name once, not per contract."""
    return with_side(
        explode_contracts(with_contest(explode_markets(snapshots), spec), prices), spec
    )


def market_prices(
    contracts: DataFrame, fill_value: float | None = 0.0, prices: Sequence[str] = PRICES
) -> DataFrame:
    """Select labeled contract prices, replacing nulls with ``fill_value`` unless it is None."""
    id_cols = ("snapshot_id", "fetched_at", "market_id", "contract_id")
    contract_prices = contracts.select(*id_cols, *SERIES, *prices)
    return (
        contract_prices
        if fill_value is None
        else fill_nulls(contract_prices, fill_value, prices)
    )


def latest_snapshot(prices: DataFrame) -> DataFrame:
    """Return each contest's rows from the latest snapshot that contains it."""
    return latest_rows(prices, ["contest"], SNAPSHOT_ORDER, few_ties=True)


def tick_candidates(
    snapshots: DataFrame, spec: ContestSpec, prices: Sequence[str] = BUYING_PRICES
) -> DataFrame:
    """Return all price observations for the main sides, setting prices outside (0, 1] to null."""
    price_exprs = [
        f"if({price} > 0 AND {price} <= 1, {price}, NULL) AS {price}"
        for price in prices
    ]
    return (
        labeled_contracts(snapshots, spec, prices)
        .filter(F.col("side").isin(*spec.sides))
        .selectExpr(*SERIES, "fetched_at", *TICK_ORDER, *price_exprs)
    )


def deduplicate_ticks(candidates: DataFrame) -> DataFrame:
    """Deduplicate `tick_candidates` to one row per contest, side and timestamp."""
    return latest_row(candidates, ["fetched_at", *SERIES], TICK_ORDER)


def contest_ticks(
    snapshots: DataFrame, spec: ContestSpec, prices: Sequence[str] = PRICES
) -> DataFrame:
    """Build a cleaned, deduplicated price series for each contest and main side."""
    candidates = tick_candidates(snapshots, spec, prices)
    return deduplicate_ticks(candidates).drop("market_pos", "contract_pos")


def priced_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a non-null ``buy_yes``, keeping only that price column."""
    return ticks.filter("buy_yes IS NOT NULL").select(*SERIES, "fetched_at", "buy_yes")
