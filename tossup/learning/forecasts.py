"""Datasets and features for the win probability, vote margin and next-day price models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tossup.functions.numbers import row_mean
from tossup.learning.holdout import CorrectionTask, is_held_out_contest
from tossup.learning.house_effects import fit_house_effects, aggregate_poll_cells
from tossup.plans.daily import PROBS, SOURCES, pivot_sources
from tossup.plans.poll_trends import RESPONDENT_VARIANCE
from tossup.sources.scratch import materialize_with

_OTHER_SOURCES = tuple(source for source in SOURCES if source != "market")
_LAG_DAYS = (1, 3)

# Half-lives, in days, of the three exponentially weighted poll averages per contest.
_HALF_LIVES = {"recent_margin": 3, "polled_margin": 10, "campaign_margin": 1_000}

# Defaults for a missing sample size or poll age, and the variance of non-sampling error.
TYPICAL_SAMPLE_SIZE = 500
_TYPICAL_AGE = 40
_DESIGN_VARIANCE = 6.0

WIN_PROBABILITY = CorrectionTask(
    target="won",
    baseline="baseline_prob",
    yardstick="baseline_prob",
    prediction="learned_prob",
    features=("boldness", "late_boldness", *(f"{source}_gap" for source in SOURCES)),
    prior_contests=300,
    is_probability=True,
)
VOTE_MARGIN = CorrectionTask(
    target="actual_margin",
    baseline="polled_margin",
    yardstick="latest_margin",
    prediction="predicted_margin",
    features=(
        "polled_margin",
        "recent_swing",
        "campaign_swing",
        "poll_age",
        "thin_margin",
    ),
    prior_contests=50,
    is_probability=False,
)
NEXT_PRICE = CorrectionTask(
    target="next_price",
    baseline="price",
    yardstick="price",
    prediction="predicted_price",
    features=(
        "lean",
        "off_week",
        *(f"{source}_gap" for source in _OTHER_SOURCES),
        *(f"{source}_move_{days}" for source in SOURCES for days in _LAG_DAYS),
    ),
    prior_contests=10,
    is_probability=True,
)


def build_win_cases(comparison: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Build the `WIN_PROBABILITY` dataset, using the mean of available sources as the baseline.

    ``boldness`` is the baseline's sensitivity to scaling its log odds. Each ``*_gap`` feature is
    the difference between one source and the baseline.
    """
    last_day = F.max("day").over(Window.partitionBy("contest"))
    return (
        comparison.withColumn("days_left", F.datediff(last_day, "day"))
        .join(outcomes, "contest")
        .withColumn("baseline_prob", row_mean(F.array(*PROBS)))
        .withColumn("held_out", is_held_out_contest())
        .selectExpr("*", "greatest(least(baseline_prob, 0.999), 0.001) AS p")
        .selectExpr(
            "contest",
            "day",
            "won = 1 AS won",
            "baseline_prob",
            "held_out",
            "p * (1 - p) * ln(p / (1 - p)) AS boldness",
            "boldness * exp(-days_left / 30) AS late_boldness",
            *(f"{source}_prob - baseline_prob AS {source}_gap" for source in SOURCES),
        )
    )


def build_margin_cases(poll_margins: DataFrame, actual_margins: DataFrame) -> DataFrame:
    """Build the `VOTE_MARGIN` dataset.

    The baseline is an exponentially weighted mean of poll margins, adjusted for house effects.
    """
    questions, metrics = materialize_with(
        poll_margins.select(
            "question_id", "contest", "pollster", "sample_size", "end_day", "margin"
        ),
        # Use a high percentile, not the max, so a mistyped year can't inflate other polls' ages.
        F.expr("percentile_approx(end_day, 0.999) AS today"),
    )
    effects = fit_house_effects(aggregate_poll_cells(questions), tolerance=0.5).select(
        "pollster", "house_effect"
    )
    age_days = F.datediff(F.lit(metrics["today"]).cast("date"), "end_day")
    sample_size = f"coalesce(sample_size, {TYPICAL_SAMPLE_SIZE})"
    variance = f"{RESPONDENT_VARIANCE}D / {sample_size} + {_DESIGN_VARIANCE}"

    def exp_weighted_mean(value: str, half_life: int) -> Column:
        weight = f"pow(0.5, least(age / {half_life}, 100)) / ({variance})"
        return F.expr(f"sum({value} * {weight}) / sum({weight})")

    return (
        questions.join(effects, "pollster", "left")
        .withColumn(
            "age", F.greatest(F.coalesce(age_days, F.lit(_TYPICAL_AGE)), F.lit(0))
        )
        .selectExpr("*", "margin - coalesce(house_effect, 0) AS adjusted")
        .groupBy("contest")
        .agg(
            F.expr("count(*) AS questions"),
            F.expr("max_by(margin, question_id) AS latest_margin"),
            exp_weighted_mean("least(age, 120)", _HALF_LIVES["polled_margin"]).alias(
                "poll_age"
            ),
            *(
                exp_weighted_mean("adjusted", days).alias(name)
                for name, days in _HALF_LIVES.items()
            ),
        )
        .join(actual_margins, "contest")
        .withColumn("held_out", is_held_out_contest())
        .selectExpr(
            "*",
            "recent_margin - polled_margin AS recent_swing",
            "campaign_margin - polled_margin AS campaign_swing",
            "polled_margin / questions AS thin_margin",
        )
    )


def build_price_cases(daily: DataFrame, holdout_start: date) -> DataFrame:
    """Build the `NEXT_PRICE` dataset with a no-change baseline. Features use no future data."""
    window = Window.partitionBy("contest").orderBy("day_number")
    last_non_null = {prob: F.last(prob, ignorenulls=True) for prob in PROBS}
    price = F.col("market_prob")
    rolling_mean = F.avg(price).over(window.rangeBetween(-6, 0))
    features = {"lean": price - 0.5, "off_week": rolling_mean - price}
    for source in SOURCES:
        current_prob = last_non_null[f"{source}_prob"].over(window)
        if source in _OTHER_SOURCES:
            features[f"{source}_gap"] = current_prob - price
        for days in _LAG_DAYS:
            lag_window = window.rangeBetween(Window.unboundedPreceding, -days)
            features[f"{source}_move_{days}"] = current_prob - last_non_null[
                f"{source}_prob"
            ].over(lag_window)
    return (
        pivot_sources(daily)
        .withColumn("day_number", F.unix_date("day"))
        .select(
            "contest",
            "day",
            price.alias("price"),
            F.max(price).over(window.rangeBetween(1, 1)).alias("next_price"),
            (F.col("day") >= holdout_start).alias("held_out"),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .dropna(subset=["price", "next_price"])
    )
