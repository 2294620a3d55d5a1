"""Venue reliability weights, estimated iteratively from agreement with a weighted consensus."""

from __future__ import annotations

from collections.abc import Sequence
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.functions.names import typed_literal
from tossup.operators.reshape import create_parameter_table
from tossup.plans.odds import PAGE
from tossup.sources.scratch import materialize_with

# A page with fewer venues has no majority against which to identify an outlier.
_MIN_VENUES = 3

# Added to every error, so that a venue which dominates the consensus can't take all the weight.
_ERROR_FLOOR = 0.0001


def estimate_venue_reliability(
    fair_odds: DataFrame, venues: Sequence[str], n_iterations: int = 10
) -> DataFrame:
    """Return ``pages``, ``rms_error`` and ``weight_share`` per venue after iterative reweighting.

    Pages are pivoted to one column per venue and materialized once. Each iteration is then a
    single scan without a shuffle that yields one error value per venue.
    """
    columns = [f"venue_{i}" for i in range(len(venues))]
    pages, page_counts = materialize_with(
        _pages(fair_odds, venues, columns),
        *(F.count(column).alias(column) for column in columns),
    )
    venue_by_column = {
        c: venue for c, venue in zip(columns, venues, strict=True) if page_counts[c]
    }

    weights = dict.fromkeys(venue_by_column, 1.0)
    errors: dict[str, float] = {}
    for _ in range(n_iterations if venue_by_column else 0):
        errors = _compute_mean_squared_errors(pages, weights)
        weights = {
            column: 1 / (error + _ERROR_FLOOR) for column, error in errors.items()
        }

    rows = [
        {
            "venue": venue,
            "pages": page_counts[column],
            "rms_error": sqrt(errors[column]),
            "weight_share": weights[column] / sum(weights.values()),
        }
        for column, venue in venue_by_column.items()
    ]
    schema = "venue string, pages bigint, rms_error double, weight_share double"
    return create_parameter_table(fair_odds.sparkSession, rows, schema)


def _pages(
    fair_odds: DataFrame, venues: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return (
        fair_odds.groupBy(*PAGE)
        .agg(
            F.expr("map_from_entries(collect_list(struct(venue, fair_prob))) AS probs")
        )
        .filter(f"size(probs) >= {_MIN_VENUES}")
        .withColumn("venues", typed_literal(list(venues), "array<string>"))
        .selectExpr(
            *(
                f"try_element_at(probs, venues[{i}]) AS {c}"
                for i, c in enumerate(columns)
            )
        )
    )


def _compute_mean_squared_errors(
    pages: DataFrame, weights: dict[str, float]
) -> dict[str, float]:
    weighted_sum = " + ".join(
        f"coalesce({c} * weights[{i}], 0)" for i, c in enumerate(weights)
    )
    total_weight = " + ".join(
        f"if({c} IS NULL, 0, weights[{i}])" for i, c in enumerate(weights)
    )
    return (
        pages.withColumn(
            "weights", typed_literal(list(weights.values()), "array<double>")
        )
        .selectExpr(*weights, f"({weighted_sum}) / ({total_weight}) AS consensus")
        .selectExpr(
            *(f"avg(({c} - consensus) * ({c} - consensus)) AS {c}" for c in weights)
        )
        .first()
        .asDict()
    )
