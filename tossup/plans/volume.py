"""Polling volume per pollster, from summaries that can be merged without rereading the polls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.functions.dates import parse_timestamp, week_start

# HyperLogLog sketches with 2**14 registers have about 0.8% error and stay small at low cardinality.
_REGISTER_BITS = 14


def weekly_summaries(polls: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Compute row counts and question and state HLL sketches per pollster and publication week."""
    return (
        polls.dropna(subset=["pollster"])
        .groupBy(
            "pollster",
            week_start(parse_timestamp("created_at", time_formats)).alias("week"),
        )
        .agg(
            F.expr("count(*) AS row_count"),
            F.hll_sketch_agg("question_id", _REGISTER_BITS).alias("questions"),
            # Sketches ignore empty strings, so append a suffix to count an empty state too.
            F.hll_sketch_agg(F.expr("concat(state, '.')"), _REGISTER_BITS).alias(
                "states"
            ),
        )
        .dropna()
    )


def polling_volume(summaries: DataFrame) -> DataFrame:
    """Aggregate counts over a cube of pollster and week; rolled-up dimensions are null."""
    return summaries.cube("pollster", "week").agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(questions)) AS questions"),
        F.expr("hll_sketch_estimate(hll_union_agg(states)) AS states"),
    )
