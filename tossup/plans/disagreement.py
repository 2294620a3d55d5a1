"""Disagreement, freshness and lead-lag analysis across forecast sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tossup.operators.groups import first_rows
from tossup.operators.reshape import unpivot_column_groups
from tossup.plans.daily import GAPS, SOURCES, materialize_with_last_day
from tossup.spec import ContestSpec

# Changes with a smaller range than this are rounding noise, so no correlation is reported.
_MIN_SPREAD = 1e-9


def top_disagreements(comparison: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` contests with the largest absolute gap per day and source pair."""
    gaps = unpivot_column_groups(
        comparison, ["day", "contest"], "pair", {g: {"gap": g} for g in GAPS}
    )
    order_cols = [F.abs("gap").desc(), "contest"]
    top_gaps = first_rows(
        gaps.dropna(subset=["gap"]), ["day", "pair"], order_cols, top_n, "place"
    )
    return top_gaps.select("day", "pair", "place", "contest", "gap")


def disagreement_spells(comparison: DataFrame, min_gap: float = 0.10) -> DataFrame:
    """Find runs of days where model A and the market differ by ``min_gap`` or more, same sign."""
    gap = F.col("model_a_minus_market")
    direction = F.when(gap >= min_gap, "model_higher").when(
        gap <= -min_gap, "market_higher"
    )
    # Every contest extends to the last day. Gaps and islands: day minus rank is constant per run.
    is_last_day = (
        F.lead("day").over(Window.partitionBy("contest").orderBy("day")).isNull()
    )
    rank = F.row_number().over(
        Window.partitionBy("contest", "direction").orderBy("day")
    )
    return (
        comparison.withColumns({"direction": direction, "is_last_day": is_last_day})
        .dropna(subset=["direction"])
        .withColumn("spell", F.col("day") - rank)
        .groupBy("contest", "direction", "spell")
        .agg(
            F.expr("min(day) AS first_day"),
            F.expr("max(day) AS last_day"),
            F.expr("int(count(*)) AS days"),
            F.expr("max(abs(model_a_minus_market)) AS peak_gap"),
            F.expr("max(is_last_day) AS still_open"),
        )
        .select(
            "contest",
            "first_day",
            "last_day",
            "direction",
            "days",
            "peak_gap",
            "still_open",
        )
    )


def favorite_flips(daily: DataFrame, spec: ContestSpec) -> DataFrame:
    """Return the days on which a source's favorite changed, ignoring probabilities of 0.5."""
    window = Window.partitionBy("contest", "source").orderBy("day")
    favorite = F.when(F.expr("prob > 0.5"), spec.challenger.name).otherwise(
        spec.incumbent.name
    )
    return (
        daily.filter("prob != 0.5")
        .select(
            "source",
            "contest",
            "day",
            favorite.alias("favorite"),
            "prob",
            F.lag("day").over(window).alias("prior_day"),
            F.lag("prob").over(window).alias("prior_prob"),
        )
        .filter("(prob > 0.5) != (prior_prob > 0.5)")
    )


def source_freshness(daily: DataFrame) -> DataFrame:
    """Compute coverage and freshness metrics per contest for each of the four sources."""
    daily, last_day = materialize_with_last_day(daily)
    previous_day = F.lag("day").over(
        Window.partitionBy("contest", "source").orderBy("day")
    )
    coverage = (
        daily.repartition("contest")
        .withColumn("gap", F.zeroifnull(F.datediff("day", previous_day) - 1))
        .groupBy("contest", "source")
        .agg(
            F.expr(
                """struct(count(*) AS days_seen, min(day) AS first_day, max(day) AS last_day,
                          max(gap) AS longest_gap) AS seen"""
            )
        )
    )
    return (
        coverage.groupBy("contest")
        .agg(
            F.expr("map_from_entries(collect_list(struct(source, seen))) AS by_source")
        )
        .withColumn("source", F.explode(F.lit(list(SOURCES))))
        .selectExpr("contest", "source", "try_element_at(by_source, source) AS seen")
        .select("contest", "source", "seen.*")
        .fillna(0, subset=["days_seen"])
        .withColumn("days_behind", F.datediff(last_day, "last_day"))
    )


def source_lead_lag(daily: DataFrame, max_lag: int = 7) -> DataFrame:
    """Cross-correlate the daily changes of each source pair at lags of 0 to ``max_lag`` days.

    Range windows cover the contest's previous day and next ``max_lag`` days, so each change is
    paired with a bounded number of others. Both windows share one shuffle and one sort of narrow
    rows; apart from that sort, a task buffers only one contest at a time.
    """
    window = Window.partitionBy("contest").orderBy("day")
    previous_probs = F.collect_list(F.struct("source", "prob")).over(
        window.rangeBetween(-1, -1)
    )
    change = F.expr(
        "prob - get(filter(yesterday, prior -> prior.source = source), 0).prob"
    )
    lookahead = F.collect_list(F.struct("day", "source", "x")).over(
        window.rangeBetween(0, max_lag)
    )
    changes = (
        daily.selectExpr("contest", "unix_date(day) AS day", "source", "prob")
        .withColumn("yesterday", previous_probs)
        .select("contest", "day", "source", change.alias("x"))
        .dropna(subset=["day", "x"])
    )
    correlation = f"""
        CASE WHEN count(*) >= 3 AND least(max(x) - min(x), max(y) - min(y)) >= {_MIN_SPREAD}
             THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS correlation"""
    return (
        changes.withColumn("ahead", lookahead)
        .selectExpr(
            "day", "source AS leader", "x", "inline(ahead) AS (later_day, follower, y)"
        )
        .withColumn("lag_days", F.col("later_day") - F.col("day"))
        .filter("leader != follower")
        .groupBy("leader", "follower", "lag_days")
        .agg(F.expr("count(*) AS pairs"), F.expr(correlation))
    )
