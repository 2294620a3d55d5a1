"""Daily challenger win probabilities by source and contest.

These are the base tables for scoring and disagreement analysis. They hold at most one row per
contest, source and day, so the size of a per-contest window is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tossup.operators.columns import with_differences
from tossup.operators.groups import latest_row
from tossup.operators.reshape import union_by_name, unpivot_column_groups
from tossup.plans import market, models, odds
from tossup.plans.report import gap_columns
from tossup.sources.scratch import materialize_with
from tossup.spec import ContestSpec

SOURCES = ("market", "odds", "model_a", "model_b")
PROBS = tuple(f"{source}_prob" for source in SOURCES)
GAPS = gap_columns("market_prob")


def daily_market_probabilities(ticks: DataFrame, spec: ContestSpec) -> DataFrame:
    """Return the last price of the challenger's Yes share per contest and day."""
    return (
        market.priced_ticks(ticks)
        .filter(F.isnotnull("contest") & (F.col("side") == spec.challenger.name))
        .groupBy("contest", F.expr("date(fetched_at) AS day"))
        .agg(F.expr("max_by(buy_yes, fetched_at) AS prob"))
    )


def daily_odds_probabilities(lines: DataFrame, spec: ContestSpec) -> DataFrame:
    """Return the consensus of each day's last quoted line, without parsing the other lines."""
    challenger_lines = lines.filter(
        F.isnotnull("contest") & (F.col("side") == spec.challenger.name)
    )
    dated = odds.quoted_lines(challenger_lines).selectExpr(
        "*", "date(scraped_at) AS day"
    )
    return odds.consensus(
        latest_row(dated, ["contest", "day"], odds.LINE_ORDER)
    ).selectExpr("contest", "date(scraped_at) AS day", "odds_prob AS prob")


def daily_model_a_probabilities(runs: DataFrame, spec: ContestSpec) -> DataFrame:
    """Return the maximum probability from model A's main branch per contest and day."""
    return _daily_max_probability(models.main_runs(runs, spec), "winstate_chal")


def daily_model_b_probabilities(runs: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the maximum probability from model B per contest and day."""
    dated = models.decoded_runs(runs, codes).withColumnRenamed("model_date", "day")
    return _daily_max_probability(dated, "projected_win_prob")


def daily_probabilities(
    ticks: DataFrame,
    lines: DataFrame,
    model_a_runs: DataFrame,
    model_b_runs: DataFrame,
    codes: DataFrame,
    spec: ContestSpec,
) -> DataFrame:
    """Return one row per ``source``, ``contest`` and ``day`` with a reported ``prob``."""
    source_dfs = {
        "market": daily_market_probabilities(ticks, spec),
        "odds": daily_odds_probabilities(lines, spec),
        "model_a": daily_model_a_probabilities(model_a_runs, spec),
        "model_b": daily_model_b_probabilities(model_b_runs, codes),
    }
    return union_by_name(
        df.selectExpr(f"'{name}' AS source", "*") for name, df in source_dfs.items()
    )


def materialize_with_last_day(daily: DataFrame) -> tuple[DataFrame, Column]:
    """Materialize a daily table and compute its latest day across all contests in the same pass."""
    materialized, metrics = materialize_with(daily, F.max("day").alias("last_day"))
    return materialized, F.lit(metrics["last_day"]).cast("date")


def pivot_sources(daily: DataFrame) -> DataFrame:
    """Pivot sources into columns per contest and day, partitioned by contest for later windows."""
    return (
        daily.repartition("contest")
        .groupBy("contest", "day")
        .agg(
            *(
                F.expr(f"max(if(source = '{s}', prob, NULL)) AS {s}_prob")
                for s in SOURCES
            )
        )
    )


def daily_comparison(daily: DataFrame) -> DataFrame:
    """Compare the four sources for every day since each contest first appeared.

    Missing values are forward-filled per source, with no lookahead.
    """
    daily, last_day = materialize_with_last_day(daily)
    window = Window.partitionBy("contest").orderBy("day")
    forward_filled = pivot_sources(daily).select(
        "contest",
        "day",
        F.datediff(F.coalesce(F.lead("day").over(window), last_day + 1), "day").alias(
            "days"
        ),
        *(
            F.last(prob_col, ignorenulls=True).over(window).alias(prob_col)
            for prob_col in PROBS
        ),
    )
    expanded = forward_filled.selectExpr(
        "*", "explode(sequence(0, days - 1)) AS days_later"
    )
    return with_differences(
        expanded.selectExpr("contest", "day + days_later AS day", *PROBS), GAPS
    )


def unpivot_sources(
    comparison: DataFrame, keys: list[str], **extra_sources: Column
) -> DataFrame:
    """Unpivot the probability columns and any ``extra_sources`` into ``source`` and ``prob``."""
    columns = {**dict(zip(SOURCES, PROBS, strict=True)), **extra_sources}
    return unpivot_column_groups(
        comparison, keys, "source", {s: {"prob": p} for s, p in columns.items()}
    )


def _daily_max_probability(runs: DataFrame, prob_col: str) -> DataFrame:
    return (
        runs.filter(f"{prob_col} BETWEEN 0 AND 1")
        .groupBy("contest", "day")
        .agg(F.max(prob_col).alias("prob"))
        .dropna()
    )
