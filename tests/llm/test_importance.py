from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    generate_prose,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, get_sample_dir
from tossup.llm import jobs
from tossup.llm.importance import (
    HashedNgrams,
    fit_log_ratios,
    resample,
    compute_importance_weights,
)
from tossup.llm.quickselect import kth_key, with_rank

RESULT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def reference_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_buckets(text: str | None, features: HashedNgrams) -> list[int]:
    words = reference_words(text)
    return [
        zlib.crc32(b" ".join(words[start : start + length])) % features.n_buckets
        for length in range(1, features.longest + 1)
        for start in range(len(words) - length + 1)
    ]


def reference_sample(
    rows: list[tuple], target_texts: list, features: HashedNgrams, percent: int
) -> list:
    raw_counts = Counter(
        bucket for row in rows for bucket in reference_buckets(row[1], features)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in reference_buckets(text, features)
    )
    n_raw = raw_counts.total() + features.n_buckets
    n_target = target_counts.total() + features.n_buckets
    scored, eligible = [], []
    for doc_id, text, _ in rows:
        log_ratios = [
            math.floor(
                1000
                * math.log(
                    (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
                )
            )
            for b in reference_buckets(text, features)
        ]
        weight = sum(log_ratios) // len(log_ratios) if log_ratios else 0
        digest = hashlib.sha256(
            f"7:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        scored.append([doc_id, len(log_ratios), weight, weight + gumbel_noise, None])
        if len(reference_words(text)) >= 20:
            eligible.append(scored[-1])
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0] or 0, row[1]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return scored


@pytest.mark.parametrize(
    ("features", "percent"), [(HashedNgrams(), 29), (HashedNgrams(97, 3), 100)]
)
def test_resample_matches_brute_force(table, features, percent):
    rows = [
        (i - 20, generate_prose(10 + i % 40, i), "s") for i in range(120)
    ] + make_edge_case_rows(5000)
    rows += [
        (500, "ÀB Ab_c9 İK K " * 8, "s"),
        *[(501, generate_prose(30, 1), "s")] * 40,
    ]
    target_texts = [generate_prose(200, 3), generate_prose(30, 1), None, ""]
    docs = with_conflicting_columns(table(DOCUMENT_SCHEMA, rows)).repartition(5)
    log_ratios = fit_log_ratios(
        docs, table("text string", [(text,) for text in target_texts]), features
    )
    sampled_df = resample(
        compute_importance_weights(docs, log_ratios, features, carry=["rank", "a.b"]),
        percent / 100,
        seed=7,
    )
    assert_same_rows(
        sampled_df.select(RESULT_COLUMNS),
        reference_sample(rows, target_texts, features, percent),
    )
    assert collect_rows(sampled_df.select("row.*").distinct()) == [("rank", "a.b")]


def test_resample_splits_duplicates_at_cutoff_and_breaks_ties_by_lowest_id(table):
    schema = "doc_id long, n_words int, n_features long, weight long"
    noise_df = resample(table(schema, [(i, 20, 39, 0) for i in (None, 1, 2)]), 0)
    tied_rows = [
        (i, 20, 39, -score)
        for i, score in collect_rows(noise_df.select("doc_id", "score"))
    ] * 4
    sampled_df = resample(table(schema, tied_rows).repartition(3), 0.5).dropna(
        subset="rank"
    )
    assert collect_rows(sampled_df.orderBy("rank").select("doc_id", "rank")) == [
        *[(1, 1), (1, 2), (1, 3), (1, 4)],
        *[(2, 5), (2, 6)],
    ]


def test_empty_input_returns_no_rows(table):
    docs = table(DOCUMENT_SCHEMA, [])
    log_ratios = fit_log_ratios(docs, docs)
    assert set(log_ratios) == {0}
    assert resample(compute_importance_weights(docs, log_ratios), 0.25).count() == 0


@pytest.mark.parametrize("k", [1, 700, 2000])
def test_quickselect_matches_full_sort(spark, table, k):
    rng = random.Random(k)
    keys = [
        (rng.choice([0, rng.randint(-50, 50)]), rng.randint(-9, 9) << 58)
        for _ in range(2000)
    ]
    keys_df = (
        table("a long, b long", keys)
        .repartition(4)
        .select(F.struct("a", "b").alias("key"))
    )
    selected_key = kth_key(keys_df, len(keys), k, n_pivots=16)
    assert tuple(spark.range(1).select(selected_key).first()[0]) == sorted(keys)[k - 1]


def test_ranks_are_consecutive_across_partitions(spark):
    keys_df = spark.range(1000, numPartitions=4).selectExpr("id * 7 % 1000 AS key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        ranked_df = with_rank(keys_df)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(ranked_df.inputFiles()) > 1
    assert_same_rows(ranked_df, [(key, key + 1) for key in range(1000)])


def test_job_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.001")
    result_df = jobs.importance_resampling(spark, data_dir)
    assert_same_rows(result_df, run_reference_sql("importance_draw", data_dir))
