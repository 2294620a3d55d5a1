"""Test simulated majority probabilities against the exact electoral vote distribution."""

from __future__ import annotations

from datetime import date
from statistics import NormalDist

import numpy as np
import pytest

from tests.support import assert_same_rows, collect_rows, get_reference_table
from tossup.jobs import daily
from tossup.learning import majority

STAKES_SCHEMA = "source string, day date, contest string, electors int, prob double"


def reference_elector_cdf(stakes: list[tuple], correlation: float) -> np.ndarray:
    """Return the CDF of electors won, averaged over 400 equally likely swings."""
    normal, cdfs = NormalDist(), []
    for swing in map(normal.inv_cdf, (np.arange(400) + 0.5) / 400):
        pmf = np.ones(1)
        for *_, electors, prob in stakes:
            if 0 < prob < 1:
                threshold = normal.inv_cdf(prob) - correlation**0.5 * swing
                prob = normal.cdf(threshold / (1 - correlation) ** 0.5)
            pmf_if_lost = np.pad(pmf, (0, electors))
            pmf_if_won = np.pad(pmf, (electors, 0))
            pmf = (1 - prob) * pmf_if_lost + prob * pmf_if_won
        cdfs.append(pmf.cumsum())
    return np.mean(cdfs, axis=0)


def test_simulation_is_accurate_and_independent_of_row_order_and_block_size(
    table, monkeypatch
):
    rng = np.random.default_rng(0)
    cases = [
        [(5, 1.0), (5, 0.0)],
        [(3, 0.5), (3, 0.5), (0, 0.9)],
        [(100, 0.04), (1, 0.5), (2, 0.7)],
        list(
            zip(rng.integers(1, 30, 60).tolist(), rng.random(60).tolist(), strict=True)
        ),
    ]
    stakes = [
        ("odds", date(2020, 10, day), f"contest {i}", *stake)
        for day, case in enumerate(cases, start=1)
        for i, stake in enumerate(case)
    ]
    actual = collect_rows(
        majority.simulate_win_probabilities(table(STAKES_SCHEMA, stakes), [0, 0.5])
    )
    assert len(actual) == 2 * len(cases)
    for _, day, correlation, contests, total, win_prob, *percentiles in actual:
        day_stakes = [stake for stake in stakes if stake[1] == day]
        cdf = reference_elector_cdf(day_stakes, correlation)
        assert (contests, total) == (len(day_stakes), len(cdf) - 1)
        assert win_prob == pytest.approx(1 - cdf[total // 2], abs=0.02)
        for quantile, estimate in zip((0.05, 0.5, 0.95), percentiles, strict=True):
            lower, upper = cdf.searchsorted([quantile - 0.02, quantile + 0.02])
            assert lower <= estimate <= upper

    monkeypatch.setattr(majority, "_CONTESTS_PER_BLOCK", 7)
    assert_same_rows(
        majority.simulate_win_probabilities(
            table(STAKES_SCHEMA, stakes[::-1]), [0, 0.5]
        ),
        actual,
    )


def test_overall_win_chance_has_one_row_per_source_day_and_correlation(
    spark, hostile_tables
):
    columns = ["source", "day", "contests", "total_electors"]
    expected = collect_rows(
        get_reference_table("expected_electors", hostile_tables).select(columns)
    )
    assert_same_rows(
        daily.overall_win_chance(spark, hostile_tables).select(columns), expected * 2
    )
