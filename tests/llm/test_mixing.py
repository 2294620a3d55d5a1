from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    make_edge_case_rows,
    get_physical_plan,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_same_rows, collect_rows
from tossup.llm.jobs import build_mix_plan
from tossup.llm.mixing import named_weights, plan_mix, repeat_rows

PLAN_COLUMNS = ["row.doc_id", "row.source", "size", "source_size", "target", "copies"]


def reference_targets(source_sizes: dict, budget: float, max_epochs: float) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining_budget = {}, budget * sum(source_sizes.values())
    while True:
        allocations = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source
            for source in weights
            if allocations[source] > max_epochs * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = max_epochs * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    sources = ["hot"] * 9 + ["Z", "a", "a", "b10", "b2", "b2", "é", "￿", "😀", "", None]
    generated_rows = [
        (i, "w " * int(rng.lognormvariate(4, 1)), rng.choice(sources))
        for i in range(3000)
    ]
    return [*generated_rows, *make_edge_case_rows(2000), (9100, "", "wordless")]


def test_targets_and_copy_counts_match_source_weights(table, rows):
    plan = collect_rows(
        build_mix_plan(table(DOCUMENT_SCHEMA, rows)).select(*PLAN_COLUMNS)
    )
    assert Counter(p[:3] for p in plan) == Counter(
        (i, s, len(split_on_whitespace(t))) for i, t, s in rows
    )
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_on_whitespace(text))
    for source, target in reference_targets(source_sizes, 1.5, 2).items():
        source_rows = [p[2:] for p in plan if p[1] == source]
        sampling_rate = target / source_sizes[source] if source_sizes[source] else 0
        for _, source_size, actual_target, copies in source_rows:
            assert (source_size, actual_target) == (
                source_sizes[source],
                pytest.approx(target),
            )
            assert copies in (math.floor(sampling_rate), math.ceil(sampling_rate))
        assert (
            abs(sum(p[3] for p in source_rows) - sampling_rate * len(source_rows)) < 1
        )
        assert abs(sum(p[0] * p[3] for p in source_rows) - target) <= 1.2 * max(
            p[0] for p in source_rows
        )


def test_copy_counts_match_sequential_prefix_sum_per_source(table, rows):
    docs = table(DOCUMENT_SCHEMA, rows).selectExpr(
        "*",
        "xxhash64(0, doc_id, text) AS draw",
        "pmod(xxhash64(0, source), 1 << 30) AS offset",
    )
    plan = (
        build_mix_plan(docs)
        .select("row.*", "size", "source_size", "target", "copies")
        .collect()
    )
    plan.sort(
        key=lambda p: (
            math.floor(8 * math.log2(p.size + 1)),
            p.draw % 256,
            p.size,
            p.draw,
        )
    )
    prefix_sums, expected = {}, []
    for p in plan:
        start = prefix_sums.get(p.source, round(Fraction(p.offset, 2**30), 12))
        prefix_sums[p.source] = start + round(
            Fraction(p.target / max(p.source_size, 1)), 12
        )
        expected.append(
            (p.doc_id, p.draw, math.floor(prefix_sums[p.source]) - math.floor(start))
        )
    assert_same_rows([(p.doc_id, p.draw, p.copies) for p in plan], expected)


def test_mix_is_independent_of_partitioning_and_extra_columns(table, rows):
    baseline_rows = collect_rows(
        repeat_rows(build_mix_plan(table(DOCUMENT_SCHEMA, rows)))
    )
    docs = with_conflicting_columns(table(DOCUMENT_SCHEMA, rows[::-1]).repartition(5))
    mixed_df = repeat_rows(build_mix_plan(docs))
    assert mixed_df.columns == docs.columns
    assert_same_rows(mixed_df, [(*row, *CONFLICTING_COLUMNS) for row in baseline_rows])
    assert not any(
        node in get_physical_plan(mixed_df)
        for node in ("Python", "Arrow", "SinglePartition")
    )


def test_mix_respects_named_weights_and_varies_by_seed(table):
    docs = table(
        DOCUMENT_SCHEMA,
        [(i, "a b", ["x", None, "unwanted"][i % 3]) for i in range(300)],
    )
    weight_fn = named_weights({"x": 5, None: 1})
    first_mix, second_mix = (
        collect_rows(repeat_rows(plan_mix(docs, weight_fn, seed=seed)))
        for seed in (1, 2)
    )
    assert Counter(row[2] for row in first_mix) == {"x": 250, None: 50}
    assert Counter(first_mix) != Counter(second_mix)


def test_empty_input_returns_no_rows(table):
    assert repeat_rows(build_mix_plan(table(DOCUMENT_SCHEMA, []))).count() == 0
