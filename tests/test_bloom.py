"""Tests for the Bloom filter used to prefilter rows before a join."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows
from tossup.operators.bloom import might_match
from tossup.operators.groups import latest_rows


@pytest.mark.parametrize(
    ("n_keys", "max_bytes", "others_passing"),
    [(0, 2**20, (0, 0)), (50_000, 2**20, (0, 0.01)), (50_000, 2**15, (0.05, 0.3))],
)
def test_no_false_negatives_and_false_positive_rate_depends_on_size_limit(
    spark, n_keys, max_bytes, others_passing
):
    df = spark.range(200_000, numPartitions=4).selectExpr(
        "id", "string(id % 7) AS `a.b`"
    )
    filtered_df = df.filter(
        might_match(df.filter(f"id < {n_keys}"), max_bytes=max_bytes)
    )
    n_true_positives, n_passed = filtered_df.selectExpr(
        f"count_if(id < {n_keys})", "count(*)"
    ).first()
    assert n_true_positives == n_keys
    assert (
        others_passing[0]
        <= (n_passed - n_true_positives) / (200_000 - n_keys)
        <= others_passing[1]
    )


def test_bloom_prefilter_does_not_change_latest_rows(table):
    rows = [
        ("a", 1, 0.0),
        ("a", 1, -0.0),
        ("a", 0, 5.0),
        (None, None, None),
        (None, None, None),
    ]
    df = table("k string, id int, v double", [*rows, ("b", 0, 5.0), ("b", None, 9.0)])
    latest_df = latest_rows(df, ["k"], ["id", "v"], sieve=["id", "v"])
    assert_same_rows(latest_df, [*rows[:2], *rows[3:], ("b", 0, 5.0)])
