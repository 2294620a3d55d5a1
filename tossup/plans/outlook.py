"""Derive expected electors, tipping points and contest ratings from win probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.functions.numbers import row_mean, to_cents
from tossup.operators.quantiles import exact_quantiles
from tossup.plans.daily import PROBS, SOURCES, unpivot_sources
from tossup.sources.scratch import materialize
from tossup.spec import ContestSpec

# The favorite's minimum win probability, in whole percent, for each rating.
RATINGS = {"toss-up": 50, "lean": 60, "likely": 75, "safe": 95}


def expected_electors(comparison: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute the challenger's expected electors per source and day."""
    return (
        probabilities_with_electors(comparison, outcomes)
        .groupBy("source", "day")
        .agg(
            F.expr("count(*) AS contests"),
            F.expr("sum(electors) AS total_electors"),
            F.expr("sum(electors * prob) AS expected_electors"),
            F.expr("sum(if(prob > 0.5, electors, 0)) AS favored_electors"),
        )
    )


def tipping_point(comparison: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Find the contest that gives the challenger a majority of electors, per source and day.

    With contests won in descending order of probability, the tipping point is the elector-weighted
    median, which is computed without sorting the contests. ``tied`` counts the contests with that
    probability, and the first by name is returned.
    """
    keys = ["source", "day"]
    contest_probs = materialize(
        probabilities_with_electors(comparison, outcomes).filter("electors > 0")
    )
    medians = exact_quantiles(
        contest_probs, keys, "prob", [50], band_width=0.01, weight="electors"
    )
    tipping_probs = medians.selectExpr(
        *keys, "observations AS total_electors", "lower AS prob"
    )
    return (
        contest_probs.join(tipping_probs, [*keys, "prob"])
        .groupBy(*keys)
        .agg(
            F.expr("min(contest) AS contest"),
            F.expr("min(prob) AS prob"),
            F.expr("count(*) AS tied"),
            F.expr("min(total_electors) AS total_electors"),
        )
    )


def contest_ratings(daily: DataFrame, spec: ContestSpec) -> DataFrame:
    """Average the sources' latest probabilities per contest to derive its favorite and rating."""
    latest_prob_exprs = (
        f"max_by(prob, day) FILTER (WHERE source = '{s}') AS {s}_prob" for s in SOURCES
    )
    percent = to_cents("mean_prob")
    favorite = F.when(percent > 50, spec.challenger.name).when(
        percent < 50, spec.incumbent.name
    )
    rating = F.lit(None)
    for name, threshold in RATINGS.items():
        rating = F.when(
            F.greatest(percent, 100 - percent) >= threshold, name
        ).otherwise(rating)
    return (
        daily.groupBy("contest")
        .agg(*map(F.expr, latest_prob_exprs))
        .withColumn("mean_prob", row_mean(F.array(*PROBS)))
        .withColumns(
            {
                "favorite": favorite,
                "rating": rating,
                "sources_split": (F.least(*PROBS) < 0.5) & (F.greatest(*PROBS) > 0.5),
            }
        )
    )


def probabilities_with_electors(
    comparison: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return ``prob`` per source, day and contest, for contests with non-null ``electors``."""
    weights = outcomes.select("contest", "electors").dropna()
    probs = unpivot_sources(
        comparison.join(weights, "contest"), ["contest", "day", "electors"]
    )
    return probs.dropna(subset=["prob"])
