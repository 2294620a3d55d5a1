"""Test fuzzy string matching and nearest-neighbor search against brute-force results."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from tests.support import assert_same_rows, collect_rows, get_reference_rows
from tossup.jobs.quality import label_match_suggestions
from tossup.operators.neighbors import nearest_neighbors

VECTOR_SCHEMA = "id string, vector array<double>"


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("tables", ["hostile_tables", "sample"])
def test_suggests_nearest_market_contest_by_edit_distance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    contests = {row["contest"] for row in get_reference_rows("market_prices", data_dir)}
    unmatched_labels = (
        {row["contest"] for row in get_reference_rows("label_crosswalk", data_dir)}
        - contests
        - {None}
    )
    expected = []
    for label in unmatched_labels:
        distances = {
            contest: edit_distance(label.lower(), contest.lower())
            for contest in contests
        }
        min_distance = min(distances.values())
        nearest = sorted(
            contest
            for contest, distance in distances.items()
            if distance == min_distance
        )
        expected.append(
            (label, nearest[0], min_distance, len(nearest))
            if min_distance <= 2
            else (label, None, None, 0)
        )
    assert_same_rows(label_match_suggestions(spark, data_dir), expected)


def validate_and_compute_recall(
    neighbors: list[tuple], points: np.ndarray, k: int
) -> float:
    """Validate neighbor ranks, uniqueness and distances, then return recall@k."""
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    assert {row[:2] for row in neighbors} == {
        (str(i), rank + 1) for i in range(len(points)) for rank in range(k)
    }
    assert len(
        {
            (query_id, neighbor_id)
            for query_id, _, neighbor_id, _ in neighbors
            if query_id != neighbor_id
        }
    ) == len(neighbors)
    assert [row[3] for row in neighbors] == pytest.approx(
        [distances[int(r[0]), int(r[2])] for r in neighbors]
    )
    kth_distances = np.sort(distances, axis=1)[:, k]
    return np.mean(
        [
            distance <= kth_distances[int(query_id)] + 1e-9
            for query_id, _, _, distance in neighbors
        ]
    )


@pytest.mark.parametrize(("recall", "least"), [(0.98, 0.95), (1.0, 1.0)])
def test_nearest_neighbors_meets_recall_on_random_vectors_with_duplicates(
    table, recall, least
):
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(600, 20)), np.zeros((300, 20))]
    )
    vectors_df = table(
        VECTOR_SCHEMA, [(str(i), point.tolist()) for i, point in enumerate(points)]
    )
    neighbors = collect_rows(
        nearest_neighbors(vectors_df, vectors_df, 5, recall, tile_rows=40)
    )
    assert validate_and_compute_recall(neighbors, points, 5) >= least


@pytest.mark.parametrize("size", [1, 2, 4])
def test_nearest_neighbors_returns_all_pairs_when_k_exceeds_input_size(table, size):
    points = np.arange(size, dtype=float)[:, None] ** 3
    vectors_df = table(
        VECTOR_SCHEMA, [(str(i), point.tolist()) for i, point in enumerate(points)]
    )
    assert nearest_neighbors(vectors_df, vectors_df, 5).count() == size * (size - 1)
