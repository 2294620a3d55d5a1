"""Evaluate forecasts, polls and venues against actual election results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tossup.functions.numbers import to_cents
from tossup.operators.columns import select_columns
from tossup.operators.groups import latest_row
from tossup.operators.joins import join_on_skewed_key
from tossup.operators.reshape import union_by_name
from tossup.plans import models
from tossup.plans.daily import PROBS, unpivot_sources
from tossup.spec import ContestSpec

MIN_EDGES = (2, 5, 10, 20)

# Clip probabilities to this minimum so that one confident miss cannot make log loss infinite.
_PROBABILITY_EPSILON = 0.001


def called_contests(outcomes: DataFrame, spec: ContestSpec) -> DataFrame:
    """Return contests with a ``winner``, adding ``won`` (1 if the challenger won, else 0)."""
    called = select_columns(
        outcomes, ["contest", "winner"], "the table of outcomes"
    ).dropna()
    return called.withColumn(
        "won", (F.col("winner") == spec.challenger.name).cast("double")
    )


def actual_margins(outcomes: DataFrame) -> DataFrame:
    """Return the challenger's actual margin, in points, where both vote shares are known."""
    return outcomes.selectExpr("contest", "dem_pct - rep_pct AS actual_margin").dropna()


def brier_score(prob_col: str = "prob") -> Column:
    """Return the mean squared error between a probability column and ``won``."""
    return F.expr(f"avg(({prob_col} - won) * ({prob_col} - won))")


def brier_by_date(
    daily: DataFrame, called: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute the daily Brier score and ``extra_aggs``, given one ``prob`` per contest and day."""
    return (
        daily.join(called, "contest")
        .groupBy("day")
        .agg(
            F.expr("count(*) AS contests"),
            *extra_aggs,
            brier_score().alias("brier_score"),
        )
    )


def complete_cases(comparison: DataFrame, called: DataFrame) -> DataFrame:
    """Keep the days of called contests covered by all four sources, for a fair comparison."""
    return comparison.dropna(subset=PROBS).join(called, "contest")


def brier_by_source(cases: DataFrame) -> DataFrame:
    """Compute each source's daily Brier score over the `complete_cases`."""
    return (
        unpivot_sources(cases, ["day", "won"])
        .groupBy("source", "day")
        .agg(F.expr("count(*) AS contests"), brier_score().alias("brier_score"))
    )


def source_leaderboard(cases: DataFrame) -> DataFrame:
    """Compute Brier score, log loss and hit rate for each source and their unweighted mean."""
    mean_prob = F.expr(f"({' + '.join(PROBS)}) / {len(PROBS)}")
    return (
        unpivot_sources(cases, ["won"], mean=mean_prob)
        .groupBy("source")
        .agg(
            F.expr("count(*) AS cases"),
            brier_score().alias("brier_score"),
            F.expr(
                f"avg(-ln(greatest(if(won = 1, prob, 1 - prob), {_PROBABILITY_EPSILON}))) AS log_loss"
            ),
            F.expr("avg(double(if(won = 1, prob > 0.5, prob < 0.5))) AS hit_rate"),
        )
    )


def calibration_table(daily: DataFrame, called: DataFrame, bins: int = 10) -> DataFrame:
    """Compute the challenger's observed win rate by source and predicted probability bin."""
    return (
        daily.join(called, "contest")
        .groupBy(
            "source", F.expr(f"int(least(floor(prob * {bins}), {bins - 1})) AS bin")
        )
        .agg(
            F.expr("count(*) AS forecasts"),
            F.expr("count(DISTINCT contest) AS contests"),
            F.expr("avg(prob) AS mean_prob"),
            F.expr("avg(won) AS win_rate"),
        )
    )


def pollster_accuracy(margins: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute each pollster's bias, MAE and RMSE against the actual margins, in points."""
    return (
        join_on_skewed_key(
            margins.dropna(subset=["pollster"]), actual_margins(outcomes), ["contest"]
        )
        .selectExpr("pollster", "contest", "margin - actual_margin AS error")
        .groupBy("pollster")
        .agg(
            F.expr("count(*) AS questions"),
            F.expr("count(DISTINCT contest) AS contests"),
            F.expr("avg(error) AS bias"),
            F.expr("avg(abs(error)) AS mean_abs_error"),
            F.expr("sqrt(avg(error * error)) AS rmse"),
        )
    )


def interval_coverage(
    model_a_runs: DataFrame,
    model_b_runs: DataFrame,
    codes: DataFrame,
    outcomes: DataFrame,
    spec: ContestSpec,
) -> DataFrame:
    """Compute each model's daily prediction interval coverage of the challenger's vote share.

    Model A forecasts a percentage of all votes; model B forecasts a fraction of the two-party vote.
    """
    model_a_intervals = models.main_runs(model_a_runs, spec).selectExpr(
        "'model_a' AS source",
        "contest",
        "day",
        "voteshare_chal_lo AS low",
        "voteshare_chal_hi AS high",
    )
    model_b_intervals = models.decoded_runs(model_b_runs, codes).selectExpr(
        "'model_b' AS source",
        "contest",
        "model_date AS day",
        "projected_vote_low AS low",
        "projected_vote_high AS high",
    )
    actual_share_expr = "if(source = 'model_a', dem_pct, try_divide(dem_pct, dem_pct + rep_pct)) AS actual"
    return (
        union_by_name([model_a_intervals, model_b_intervals])
        .filter("low <= high")
        .distinct()
        .join(outcomes, "contest")
        .selectExpr("source", "day", "low", "high", actual_share_expr)
        .dropna()
        .groupBy("source", "day")
        .agg(
            F.expr("count(*) AS intervals"),
            F.expr("count_if(actual < low) AS below"),
            F.expr("count_if(actual > high) AS above"),
            F.expr("count_if(actual BETWEEN low AND high) / count(*) AS coverage"),
        )
    )


def venue_accuracy(fair_probs: DataFrame, called: DataFrame) -> DataFrame:
    """Compute Brier scores for each venue's closing odds and the consensus on the same contests."""
    return (
        latest_row(fair_probs, ["contest", "venue"], ["scraped_at", "scrape_id"])
        .withColumn("consensus", F.avg("fair_prob").over(Window.partitionBy("contest")))
        .join(called, "contest")
        .groupBy("venue")
        .agg(
            F.expr("count(*) AS contests"),
            brier_score("fair_prob").alias("brier_score"),
            brier_score("consensus").alias("consensus_brier"),
        )
    )


def edge_returns(
    bars: DataFrame,
    daily: DataFrame,
    called: DataFrame,
    spec: ContestSpec,
    min_edges: Sequence[int] = MIN_EDGES,
) -> DataFrame:
    """Backtest buying one share when a source's edge first reaches each threshold, in cents."""
    is_challenger = F.col("side") == spec.challenger.name
    side_prob = F.when(is_challenger, F.col("prob")).otherwise(1.0 - F.col("prob"))
    return (
        bars.join(daily.filter("source != 'market'"), ["contest", "day"])
        .withColumn("edge", to_cents(side_prob - F.col("close_price")))
        .withColumn("min_edge", F.explode(F.lit(list(min_edges))))
        .filter("edge >= min_edge")
        .groupBy("source", "min_edge", "contest", "side")
        .agg(F.expr("min_by(close_price, day) AS price"))
        .join(called, "contest")
        .groupBy("source", "min_edge")
        .agg(
            F.expr("count(*) AS bets"),
            F.expr("count_if(side = winner) AS wins"),
            F.expr("sum(price) AS spent"),
        )
        .selectExpr("*", "wins / spent AS payout_ratio")
    )
