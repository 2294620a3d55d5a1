"""Ensemble weights for the four sources that minimize the historical Brier score."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from tossup.operators.reshape import create_parameter_table
from tossup.plans.daily import PROBS, SOURCES

_SCHEMA = (
    "source string, cases bigint, own_brier double, weight double, blend_brier double"
)


def blend_weights(cases: DataFrame) -> DataFrame:
    """Fit optimal non-negative weights that sum to 1 on `scoring.complete_cases`.

    A blend's Brier score depends only on the mean pairwise products of the sources' errors,
    so a single aggregation reduces any number of cases to a 4x4 matrix.
    """
    moment_exprs = [
        f"avg(({left} - won) * ({right} - won))" for left in PROBS for right in PROBS
    ]
    case_count, *moments = cases.selectExpr("count(*)", *moment_exprs).first()
    if not case_count:
        return create_parameter_table(cases.sparkSession, [], _SCHEMA)

    error_matrix = np.reshape(moments, (len(PROBS), len(PROBS)))
    weights = solve_simplex_weights(error_matrix)
    rows = [
        {
            "source": source,
            "cases": case_count,
            "own_brier": source_brier,
            "weight": weight,
            "blend_brier": weights @ error_matrix @ weights,
        }
        for source, source_brier, weight in zip(
            SOURCES, error_matrix.diagonal(), weights, strict=True
        )
    ]
    return create_parameter_table(cases.sparkSession, rows, _SCHEMA)


def solve_simplex_weights(error_matrix: np.ndarray) -> np.ndarray:
    """Find the ``w`` on the simplex minimizing ``w @ error_matrix @ w`` by enumerating supports."""
    num_sources = len(error_matrix)
    candidates = []
    for size in range(1, num_sources + 1):
        for support in map(list, combinations(range(num_sources), size)):
            kkt_matrix = np.ones((size + 1, size + 1))
            kkt_matrix[:size, :size] = error_matrix[np.ix_(support, support)]
            kkt_matrix[size, size] = 0
            solution = np.linalg.lstsq(kkt_matrix, np.eye(size + 1)[size], rcond=None)[
                0
            ][:size]
            if (solution >= 0).all():
                weights = np.zeros(num_sources)
                weights[support] = solution / solution.sum()
                candidates.append(weights)
    return min(candidates, key=lambda w: w @ error_matrix @ w)
