"""Isotonic calibration of market prices to observed win rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.functions.numbers import to_cents

# Max-min formula for isotonic regression (Barlow et al., 1972): the fit at level i is the maximum
# over start <= i of the minimum over end >= i of the pooled win rate for levels start to end.
_FITTED_LEVELS_SQL = """
    transform(levels, (level, place) -> struct(
        level.price_cents AS price_cents,
        level.cases AS cases,
        level.wins AS wins,
        array_max(transform(sequence(0, place), first ->
            array_min(transform(sequence(place + 1, size(levels)), past ->
                (wins_before[past] - wins_before[first])
                / (cases_before[past] - cases_before[first])
            ))
        )) AS calibrated_prob
    ))"""
_CUMULATIVE_SUM_SQL = (
    "aggregate({}, array(0L), (sums, n) -> array_append(sums, array_max(sums) + n))"
)


def fit_calibration_curve(bars: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Fit an isotonic (non-decreasing) regression of win outcome on the daily closing price.

    Prices are whole cents, so any number of bars aggregates to at most 101 levels before fitting.
    """
    return (
        bars.join(outcomes, "contest")
        .groupBy(to_cents("close_price").cast("int").alias("price_cents"))
        .agg(F.expr("count(*) AS cases"), F.expr("count_if(side = winner) AS wins"))
        .selectExpr(
            "sort_array(collect_list(struct(price_cents, cases, wins))) AS levels"
        )
        .selectExpr(
            "levels",
            f"{_CUMULATIVE_SUM_SQL.format('levels.cases')} AS cases_before",
            f"{_CUMULATIVE_SUM_SQL.format('levels.wins')} AS wins_before",
        )
        .selectExpr(f"inline({_FITTED_LEVELS_SQL})")
    )


def apply_calibration_curve(
    prices: DataFrame, price_col: str, curve: DataFrame
) -> DataFrame:
    """Add ``calibrated_prob`` from the nearest curve level at or below each price.

    Prices below the curve's range use its lowest level.
    """
    levels = curve.selectExpr(
        "collect_list(struct(price_cents, calibrated_prob))"
    ).scalar()
    levels_at_or_below = "filter(_levels, level -> level.price_cents <= _cents)"
    prob_expr = (
        f"coalesce(array_max({levels_at_or_below}), array_min(_levels)).calibrated_prob"
    )
    return (
        prices.withColumns({"_levels": levels, "_cents": to_cents(price_col)})
        .withColumn("calibrated_prob", F.expr(f"if(_cents IS NULL, NULL, {prob_expr})"))
        .drop("_levels", "_cents")
    )
