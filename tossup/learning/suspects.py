"""Unsupervised anomaly detection for poll questions.

Each question is compared with the expected margin for its contest and pollster. Its margin is
modeled as a mixture, fitted by expectation-maximization (Dempster et al., 1977):

``ordinary``
    centered on the expected margin, with a learned variance that decreases with sample size;
``swapped``
    the same variance, but centered on the negated expected margin;
``wrong_contest``
    distributed like margins across all contests, or offset from the expected margin by the
    typical difference between two contests.

Questions with impossible shares, or whose share total is an outlier, are always ``implausible``.
A question missing either side's share has no margin to score and is ``incomplete``.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.functions.names import typed_literal
from tossup.learning.forecasts import TYPICAL_SAMPLE_SIZE
from tossup.operators.joins import left_join, aggregate_for_skew_join
from tossup.plans.poll_trends import RESPONDENT_VARIANCE
from tossup.sources.scratch import materialize, materialize_with

MIXTURE_COMPONENTS = ("ordinary", "swapped", "wrong_contest", "displaced")
_INITIAL_MIXTURE_WEIGHTS = np.array([0.97, 0.01, 0.01, 0.01])

# The variance of a margin is a learned linear combination of these columns.
_NOISE_COLUMNS = ("sampling_noise", "level_noise", "steady_noise")
# Errors in valid polls can have heavier tails than a normal distribution, so noise follows
# Student's t, with whichever of these degrees of freedom fits best.
_DEGREES_OF_FREEDOM = (4, 8, 16, 32, 128)
# Fitting stops when an iteration improves the mean log-likelihood by less than this.
_CONVERGENCE_TOLERANCE = 1e-8

# Maximum age of a published average, and its weight as an equivalent number of polls.
_AVERAGE_DAYS = 7
_AVERAGE_WEIGHT = 20

# A pollster's house effect is its mean clipped residual, shrunk toward zero by a pseudo-count.
_RESIDUAL_CAP = 10
_HOUSE_EFFECT_PRIOR = 10

# A share total more than this many interquartile ranges from the median is implausible.
_TOTAL_RANGES = 5


def score_poll_anomalies(questions: DataFrame) -> DataFrame:
    """Return each question's ``expected_margin``, ``suspicion`` score (0 to 1) and ``verdict``.

    Expects the output of `poll_trends.with_prior_average` for questions whose shares are
    unvalidated and may be null.
    """
    questions, global_stats = materialize_with(
        _with_expected_margin(materialize(questions)),
        F.expr("coalesce(avg(if(is_possible, margin, NULL)), 0) AS any_mean"),
        F.expr("greatest(var_pop(if(is_possible, margin, NULL)), 100) AS any_variance"),
        F.expr("percentile_approx(total, 0.5) AS usual_total"),
        F.expr(
            "percentile_approx(total, 0.75) - percentile_approx(total, 0.25) AS total_range"
        ),
    )
    model = global_stats | _fit_mixture(
        questions.filter("is_possible AND expected_margin IS NOT NULL"), global_stats
    )
    return _with_posteriors(questions, model).selectExpr(
        "question_id",
        "contest",
        "pollster",
        "challenger_pct",
        "incumbent_pct",
        "margin",
        "expected_margin",
        "if(is_plausible, coalesce(1 - ordinary, 1 - model.ordinary), 1) AS suspicion",
        """CASE WHEN margin IS NULL THEN 'incomplete'
                WHEN NOT is_plausible THEN 'implausible'
                WHEN suspicion <= 0.5 THEN 'ordinary'
                WHEN swapped > wrong_contest + displaced THEN 'swapped'
                ELSE 'wrong_contest' END AS verdict""",
        "suspicion > 0.5 AS is_suspect",
    )


def _with_expected_margin(questions: DataFrame) -> DataFrame:
    """Add ``expected_margin`` and its variance component columns."""
    questions = questions.selectExpr(
        "*",
        "challenger_pct + incumbent_pct AS total",
        """challenger_pct BETWEEN 0 AND 100 AND incumbent_pct BETWEEN 0 AND 100 AND total <= 102
           AS is_possible""",
    )
    # The median is only a useful baseline for a question if the contest has at least two others.
    contest_medians = aggregate_for_skew_join(
        questions.filter("is_possible"),
        ["contest"],
        F.expr("percentile_approx(margin, 0.5, 1000) AS median_margin"),
        F.expr(
            f"if(count(*) < 3, 0, least(count(*) / 2, {_AVERAGE_WEIGHT})) AS median_worth"
        ),
    )
    is_recent = f"datediff(end_day, average_date) <= {_AVERAGE_DAYS}"
    with_baseline = left_join(questions, contest_medians, ["contest"]).selectExpr(
        "*",
        f"if({is_recent}, {_AVERAGE_WEIGHT}, 0) AS average_worth",
        "average_worth + coalesce(median_worth, 0) AS worth",
        """try_divide(coalesce(average_worth * average_margin, 0)
                      + coalesce(median_worth * median_margin, 0), worth) AS level""",
    )
    clipped_residual = (
        f"greatest(least(margin - level, {_RESIDUAL_CAP}), -{_RESIDUAL_CAP})"
    )
    house_effects = aggregate_for_skew_join(
        with_baseline.filter("is_possible AND level IS NOT NULL"),
        ["pollster"],
        F.expr(f"sum({clipped_residual}) / (count(*) + {_HOUSE_EFFECT_PRIOR}) AS lean"),
    )
    return left_join(with_baseline, house_effects, ["pollster"]).selectExpr(
        *questions.columns,
        "level + coalesce(lean, 0) AS expected_margin",
        f"{RESPONDENT_VARIANCE}D / coalesce(sample_size, {TYPICAL_SAMPLE_SIZE}) AS sampling_noise",
        f"{RESPONDENT_VARIANCE / TYPICAL_SAMPLE_SIZE}D / greatest(worth, 1) AS level_noise",
        "1D AS steady_noise",
    )


def _with_posteriors(questions: DataFrame, model: dict[str, float]) -> DataFrame:
    """Add the posterior probability of each mixture component for every question."""
    fields = ", ".join(f"{name}: double" for name in model)
    variance = " + ".join(f"model.{name} * {name}" for name in _NOISE_COLUMNS)
    component_params = {
        "ordinary": ("expected_margin", f"({variance})"),
        "swapped": ("(-expected_margin)", f"({variance})"),
        "wrong_contest": ("model.any_mean", "model.any_variance"),
        "displaced": ("expected_margin", "(2 * model.any_variance)"),
    }
    densities = []
    for component, (mean, scale) in component_params.items():
        densities += [
            f"pow(margin - {mean}, 2) / {scale} / model.freedom AS {component}_miss",
            f"model.{component} / sqrt({scale} * pow(1 + {component}_miss, model.freedom + 1)) AS if_{component}",
        ]
    total_density = " + ".join(f"if_{component}" for component in MIXTURE_COMPONENTS)
    max_deviation = f"{_TOTAL_RANGES} * greatest(model.total_range, 1)"
    return (
        questions.withColumn("model", typed_literal(model, f"struct<{fields}>"))
        .selectExpr("*", *densities)
        .selectExpr(
            "*",
            *(
                f"try_divide(if_{component}, {total_density}) AS {component}"
                for component in MIXTURE_COMPONENTS
            ),
            f"is_possible AND abs(total - model.usual_total) <= {max_deviation} AS is_plausible",
        )
    )


def _fit_mixture(
    questions: DataFrame, global_stats: dict[str, float]
) -> dict[str, float]:
    """Fit the mixture weights, variance coefficients and degrees of freedom to all questions.

    Spark aggregates the questions into bins so that iterations do not rescan them. The number of
    bins is bounded by the range of margins and sample sizes.
    """
    bins = (
        questions.groupBy(
            F.expr("rint(2 * (margin - expected_margin)) / 2"),
            F.expr("rint(expected_margin / 2) * 2"),
            *(F.expr(f"pow(2, rint(2 * log2({name})) / 2)") for name in _NOISE_COLUMNS),
        )
        .count()
        .toArrow()
    )
    residual, expected, *noise_terms, counts = (
        column.to_numpy() for column in bins.columns
    )
    residuals = np.stack(
        [
            residual,
            residual + 2 * expected,
            residual + expected - global_stats["any_mean"],
            residual,
        ]
    )
    fits = [
        _fit_binned_mixture(
            residuals**2,
            np.stack(noise_terms),
            global_stats["any_variance"],
            counts,
            dof,
        )
        for dof in _DEGREES_OF_FREEDOM
    ]
    return max(fits, key=lambda fit: fit[0])[1]


def _fit_binned_mixture(
    sq_residuals: np.ndarray,
    noise_terms: np.ndarray,
    global_variance: float,
    counts: np.ndarray,
    dof: int,
) -> tuple[float, dict[str, float]]:
    """Run EM on squared residuals per component and bin. Return the log-likelihood and model."""
    weights = _INITIAL_MIXTURE_WEIGHTS
    noise_coefs = np.ones(len(noise_terms))
    log_likelihood = -math.inf
    log_norm = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof) / 2
    while counts.size:
        variance = noise_coefs @ noise_terms
        scales = np.stack(
            np.broadcast_arrays(
                variance, variance, global_variance, 2 * global_variance
            )
        )
        tail_terms = (dof + 1) * np.log1p(sq_residuals / scales / dof)
        densities = weights[:, None] * np.exp(
            log_norm - (np.log(scales) + tail_terms) / 2
        )
        prev_log_likelihood = log_likelihood
        log_likelihood = np.average(np.log(densities.sum(axis=0)), weights=counts)
        if log_likelihood - prev_log_likelihood < _CONVERGENCE_TOLERANCE:
            break
        soft_counts = counts * densities / densities.sum(axis=0)
        # One pseudo-observation keeps weights and noise coefficients above zero on small inputs.
        weights = (soft_counts.sum(axis=1) + _INITIAL_MIXTURE_WEIGHTS) / (
            counts.sum() + 1
        )
        weighted_squares = (
            soft_counts * sq_residuals * (dof + 1) / (dof * scales + sq_residuals)
        )[:2].sum(axis=0)
        variance_shares = noise_coefs[:, None] * noise_terms / variance
        noise_coefs = (noise_coefs * (variance_shares @ weighted_squares) + 1) / (
            variance_shares @ soft_counts[:2].sum(axis=0) + 1
        )
    values = [*weights.tolist(), *noise_coefs.tolist(), dof]
    return log_likelihood, dict(
        zip([*MIXTURE_COMPONENTS, *_NOISE_COLUMNS, "freedom"], values, strict=True)
    )
