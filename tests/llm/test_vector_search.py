from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import functions as F

from tests.llm.corpus import run_reference_sql, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows
from tossup.llm import jobs
from tossup.llm.vector_search import VectorSummaries, quantize, top_inner_products

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def filter_valid_rows(rows: list[tuple]) -> list[tuple]:
        return [
            (i, v) for i, v in rows if i is not None and v is not None and None not in v
        ]

    def saturating_dot_product(left: list[int], right: list[int]) -> int:
        return max(
            -(2**63),
            min(2**63 - 1, sum(a * b for a, b in zip(left, right, strict=False))),
        )

    results = []
    for query_id, query in filter_valid_rows(queries):
        top_k = sorted(
            (-saturating_dot_product(query, v), i)
            for i, v in filter_valid_rows(candidates)
            if i != query_id
        )[:k]
        results += [
            (query_id, rank, i, -negated_score)
            for rank, (negated_score, i) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize("blocks", [{}, {"query_block": 10, "candidate_block": 150}])
def test_search_matches_brute_force_with_ties_and_edge_cases(table, blocks):
    rng = random.Random(1)
    rows = [(i, rng.choices([-1, 0, 1], k=9)) for i in range(600)]
    edge_cases = [
        (700, None),
        (701, [1, None]),
        (None, [9] * 9),
        (702, []),
        (703, [5]),
        rows[0],
    ]
    queries = rows[::20] + edge_cases
    candidates = rows + edge_cases
    input_dfs = (
        with_conflicting_columns(table(VECTOR_SCHEMA, input_rows))
        for input_rows in (queries, candidates)
    )
    assert_same_rows(
        top_inner_products(*input_dfs, 7, **blocks),
        brute_force_search(queries, candidates, 7),
    )


def test_search_handles_fewer_than_k_candidates_and_overflow(table):
    rows = [(1, [2**62, 1]), (2, [2**62, 3]), (3, [-(2**62), 0]), (4, [1, 1])]
    vectors_df = table(VECTOR_SCHEMA, rows)
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 10),
        brute_force_search(rows, rows, 10),
    )
    assert top_inner_products(vectors_df, table(VECTOR_SCHEMA, []), 10).count() == 0
    assert top_inner_products(table(VECTOR_SCHEMA, []), vectors_df, 10).count() == 0


def test_upper_bounds_hold_and_tighten_from_coarse_to_fine():
    vectors = np.random.default_rng(1).integers(-200, 200, (300, 64))
    bounds = [level @ level.T for level in VectorSummaries(vectors).levels]
    exact = vectors @ vectors.T
    assert len(bounds) == 3
    for coarse, fine in zip(bounds, [*bounds[1:], exact], strict=True):
        assert (coarse >= fine - 1e-6).all()


def test_pruning_reduces_search_cost_on_clustered_vectors(spark, table):
    rng = np.random.default_rng(2)
    centers = rng.normal(0, 100, (40, 64))
    vectors = (
        centers[rng.integers(40, size=4000)] + rng.normal(0, 20, (4000, 64))
    ).astype(int)
    rows = list(enumerate(vectors.tolist()))
    cost_accumulator = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )
    input_dfs = table(VECTOR_SCHEMA, rows[::100]), table(VECTOR_SCHEMA, rows)
    actual_df = top_inner_products(
        *input_dfs, 10, candidate_block=1000, work=cost_accumulator
    )
    assert_same_rows(actual_df, brute_force_search(rows[::100], rows, 10))

    pair_counts = [cost_accumulator.value[cost] for cost in (8, 16, 32, 64)]
    assert pair_counts[0] == 40 * 4000 and pair_counts == sorted(
        pair_counts, reverse=True
    )
    assert (
        sum(cost * count for cost, count in cost_accumulator.value.items())
        < 0.5 * 64 * pair_counts[0]
    )


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(table):
    rows = [
        ([0.5, -0.0001],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
    ]
    actual_df = table("v array<float>", rows).select(quantize(F.col("v"), 1024))
    assert collect_rows(actual_df) == [([512, -1],), ([],), *[(None,)] * 4]


def test_job_matches_reference_sql(spark, sample):
    assert_same_rows(
        jobs.nearest_vectors(spark, sample),
        run_reference_sql("nearest_vectors", sample),
    )
