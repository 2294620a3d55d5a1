from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import (
    assert_same_rows,
    plans_stored_by,
    collect_rows,
    get_sample_dir,
    get_shuffle_stats,
)
from tossup.llm import jaccard_join, jobs
from tossup.llm.components import find_component_roots
from tossup.llm.jaccard_join import JaccardJoin
from tossup.llm.minhash import Banding, band_hashes


def get_shingles(text: str | None) -> frozenset:
    words = split_on_whitespace(text)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def reference_similar_pairs(rows: list[tuple]) -> dict[tuple[int, int], float]:
    shingles = [get_shingles(text) for _, text, _ in rows]
    overlaps = {
        (i, j): len(shingles[i] & shingles[j])
        for i, j in combinations(range(len(rows)), 2)
    }
    scores = {
        (i, j): n / (len(shingles[i]) + len(shingles[j]) - n)
        for (i, j), n in overlaps.items()
    }
    return {pair: score for pair, score in scores.items() if score >= 0.8}


def reference_clusters(rows: list[tuple]) -> list[frozenset]:
    clusters = [frozenset([i]) for i in range(len(rows))]
    for i, j in reference_similar_pairs(rows):
        for member in (merged := clusters[i] | clusters[j]):
            clusters[member] = merged
    return clusters


def get_canonical_row(rows: list[tuple], members: frozenset) -> tuple:
    return min((rows[i] for i in members), key=lambda row: (row[0] is None, row[0]))


def reference_result(rows: list[tuple]) -> list[tuple]:
    similar_pairs = reference_similar_pairs(rows)
    return [
        (
            row[0],
            get_canonical_row(rows, members)[0],
            sum(i in pair for pair in similar_pairs),
        )
        for i, (row, members) in enumerate(
            zip(rows, reference_clusters(rows), strict=True)
        )
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    texts = []
    for group, size in enumerate([1, 1, 2, 2, 3, 5, 60]):
        for _ in range(size):
            words = generate_prose(150, group).split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(150)] = str(rng.random())
            texts.append(" ".join(words))
    base_words = generate_prose(400, 99).split()
    sliding_windows = [
        " ".join(base_words[start : start + 104]) for start in range(0, 250, 10)
    ]
    boundary_texts = [
        " ".join(generate_prose(104, 98).split()[:n]) for n in (104, 84, 83)
    ]
    texts += [*sliding_windows, *boundary_texts, "a b", "a  b\n", "a b c"]
    ids = rng.sample(range(1000), len(texts))
    return [
        *((i, text, "s") for i, text in zip(ids, texts, strict=True)),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(block_texts=7, block_bytes=5000)]
)
def test_clusters_and_link_counts_match_brute_force(table, rows, join):
    result_df = join.classes(with_conflicting_columns(table(DOCUMENT_SCHEMA, rows)))
    assert_same_rows(result_df, reference_result(rows))


def test_job_matches_brute_force(spark):
    data_dir = get_sample_dir("sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", "source"
    )
    assert_same_rows(
        jobs.jaccard_join(spark, data_dir), reference_result(collect_rows(docs))
    )


def test_unmatched_documents_are_not_shuffled(table):
    rows = [(i, generate_prose(30, min(i, 990)), "s") for i in range(1000)]
    deduplicated_df = JaccardJoin().keep_one(table(DOCUMENT_SCHEMA, rows))
    assert_same_rows(deduplicated_df.collect(), rows[:991])
    assert (
        sum(
            count
            for columns, count in get_shuffle_stats(deduplicated_df)
            if "row#" in columns
        )
        < 40
    )


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, table):
    base_text = generate_prose(100, 1)
    near_duplicates_df = spark.range(30_000).select(
        F.col("id").alias("doc_id"),
        F.concat_ws(" ", F.lit(base_text), "id").alias("text"),
    )
    # Jaccard similarity to each near duplicate is 96/117 and 96/122, respectively.
    boundary_rows = [
        (-1, f"{base_text} {generate_prose(20, 2)}", "s"),
        (-2, f"{base_text} {generate_prose(25, 3)}", "s"),
    ]
    result_df = JaccardJoin().classes(
        near_duplicates_df.union(table(DOCUMENT_SCHEMA, boundary_rows).drop("source"))
    )
    assert_same_rows(
        result_df.groupBy("class_id", "n_links").count(),
        [(-1, 30_000, 30_001), (-2, 0, 1)],
    )


def test_pairs_match_brute_force(table, rows):
    distinct_rows = list(
        {row[1]: row for row in rows if row[0] is not None and row[1]}.values()
    )
    expected = [
        (*sorted([distinct_rows[i][0], distinct_rows[j][0]]), score)
        for (i, j), score in reference_similar_pairs(distinct_rows).items()
    ]
    assert any(score == 0.8 for *_, score in expected)
    assert_same_rows(
        JaccardJoin(block_texts=20).pairs(table(DOCUMENT_SCHEMA, distinct_rows)),
        expected,
    )


def test_deduplication_keeps_one_complete_row_per_cluster(table, rows):
    expected = [
        (*get_canonical_row(rows, members), *CONFLICTING_COLUMNS)
        for members in set(reference_clusters(rows))
    ]
    deduplicated_df = JaccardJoin().keep_one(
        with_conflicting_columns(table(DOCUMENT_SCHEMA, rows))
    )
    assert_same_rows(deduplicated_df, expected)


@pytest.mark.parametrize("method", [JaccardJoin.classes, JaccardJoin.pairs])
def test_does_not_broadcast_data_of_unknown_size(table, method):
    docs = table(
        DOCUMENT_SCHEMA,
        [(i, f"{generate_prose(100, i // 2)} {i}", "s") for i in range(6)],
    )
    with plans_stored_by(jaccard_join) as plans:
        jaccard_join.materialize(method(JaccardJoin(), docs))
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_empty_input_returns_no_clusters(table):
    assert JaccardJoin().classes(table(DOCUMENT_SCHEMA, [])).count() == 0


def test_band_collision_rate_matches_theoretical_probability():
    banding = Banding.for_recall(0.8, 0.9999, 192)
    assert (
        banding.recall(0.8)
        >= 0.9999
        > Banding(banding.bands - 1, banding.rows).recall(0.8)
    )
    words = [generate_prose(104, seed).split() for seed in range(1500)]
    full_texts, truncated_texts = (
        pa.array([" ".join(w[:n]) for w in words]) for n in (104, 84)
    )
    collisions = band_hashes(full_texts, 5, banding, 0) == band_hashes(
        truncated_texts, 5, banding, 0
    )
    collision_prob = 0.8**banding.rows
    assert collisions.mean() == pytest.approx(collision_prob, abs=0.01)
    assert np.var(collisions.sum(axis=1)) < 1.15 * banding.bands * collision_prob * (
        1 - collision_prob
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 16)


def test_finds_connected_components_of_path_and_star_graphs(table):
    edges = [(i + 1, i) for i in range(70)] + [(200, i) for i in range(100, 130)]
    expected = [(i, 0) for i in range(1, 71)] + [
        (i, 100) for i in [*range(101, 130), 200]
    ]
    assert_same_rows(
        find_component_roots(table("node long, root long", edges)), expected
    )
