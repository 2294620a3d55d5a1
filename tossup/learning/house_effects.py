"""Estimate pollster house effects, controlling for the contests each pollster covers.

A margin is modeled as a contest level plus a pollster effect, with a ridge penalty on the effects.
Each level equals the contest's mean adjusted margin, which reduces the fit to one linear system
in the effects. The number of pollsters grows with the number of contests, so the system is solved
in Spark by preconditioned conjugate gradient, on DataFrames with one row per pollster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.operators.joins import aggregate_for_skew_join
from tossup.sources.scratch import materialize, materialize_with

_MAX_ITERATIONS = 500

# These inner products determine the full update, so each iteration needs only one pass.
_ITERATION_AGGREGATES = (
    "sum(direction * image) AS curvature",
    "sum(residual * residual / scale) AS residual_norm",
    "sum(residual * image / scale) AS overlap",
    "sum(image * image / scale) AS image_norm",
    "max(abs(residual)) AS worst_residual",
)


def aggregate_poll_cells(margins: DataFrame) -> DataFrame:
    """Compute the fit's sufficient statistics: margin count and sum per contest and pollster."""
    return materialize(
        margins.dropna(subset=["pollster"])
        .groupBy("contest", "pollster")
        .agg(F.expr("count(*) AS questions"), F.expr("sum(margin) AS total"))
    )


def fit_house_effects(
    cells: DataFrame, penalty: float = 10.0, tolerance: float = 0.005
) -> DataFrame:
    """Fit each pollster's ``house_effect`` in points, within ``tolerance`` of the exact solution.

    The system is diagonally dominant by ``penalty``, so the error in any effect is bounded by the
    maximum absolute residual divided by ``penalty``. This bound is the convergence criterion.
    """
    static_columns = ("pollster", "questions", "contests", "scale")
    state = _sum_pollster_residuals(cells).selectExpr(
        *static_columns[:-1],
        f"questions + {penalty}D AS scale",
        "0D AS effect",
        "excess AS residual",
        "excess / scale AS direction",
    )
    state = materialize(state)
    for _ in range(_MAX_ITERATIONS):
        state = _with_matrix_vector_product(state, cells, penalty)
        state, metrics = materialize_with(state, *map(F.expr, _ITERATION_AGGREGATES))
        if (metrics["worst_residual"] or 0.0) <= tolerance * penalty:
            return state.selectExpr(*static_columns[:-1], "effect AS house_effect")
        alpha = metrics["residual_norm"] / metrics["curvature"]
        norm_delta = alpha * (alpha * metrics["image_norm"] - 2 * metrics["overlap"])
        beta = 1 + norm_delta / metrics["residual_norm"]
        residual = F.col("residual") - alpha * F.col("image")
        state = state.select(
            *static_columns,
            (F.col("effect") + alpha * F.col("direction")).alias("effect"),
            residual.alias("residual"),
            (residual / F.col("scale") + beta * F.col("direction")).alias("direction"),
        )
    raise RuntimeError(f"the house effects did not settle in {_MAX_ITERATIONS} steps")


def compute_adjusted_contest_means(cells: DataFrame, effects: DataFrame) -> DataFrame:
    """Compute each contest's mean margin, adjusted for house effects."""
    return (
        cells.join(effects.select("pollster", "house_effect"), "pollster")
        .groupBy("contest")
        .agg(
            F.expr("sum(questions) AS questions"),
            F.expr("sum(total - questions * house_effect) / sum(questions) AS level"),
        )
    )


def _sum_pollster_residuals(cells: DataFrame) -> DataFrame:
    """Sum each pollster's residuals relative to the contest means."""
    contest_means = aggregate_for_skew_join(
        cells, ["contest"], F.expr("sum(total) / sum(questions) AS mean")
    )
    return (
        cells.join(contest_means, "contest")
        .groupBy("pollster")
        .agg(
            F.expr("sum(questions) AS questions"),
            F.expr("count(*) AS contests"),
            F.expr("sum(total - questions * mean) AS excess"),
        )
    )


def _with_matrix_vector_product(
    state: DataFrame, cells: DataFrame, penalty: float
) -> DataFrame:
    """Add ``image``, the product of the system matrix and the ``direction`` vector."""
    direction_cells = cells.join(
        state.select("pollster", "direction"), "pollster"
    ).selectExpr("contest", "pollster", "questions", "questions * direction AS total")
    residual_sums = _sum_pollster_residuals(direction_cells).select(
        "pollster", "excess"
    )
    product = F.col("excess") + penalty * F.col("direction")
    return (
        state.join(residual_sums, "pollster")
        .withColumn("image", product)
        .drop("excess")
    )
