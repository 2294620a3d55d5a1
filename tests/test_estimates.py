"""Test iterative, sampling and sketch-based algorithms against local brute-force references."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_question_rows, write_tables
from tests.support import (
    assert_same_rows,
    collect_rows,
    get_reference_frame,
    get_reference_table,
)
from tossup.jobs import learning, odds, polls
from tossup.jobs.inputs import read_cases
from tossup.learning import bootstrap
from tossup.learning.blend import solve_simplex_weights
from tossup.learning.recalibration import apply_calibration_curve
from tossup.plans.poll_trends import review_sample
from tossup.sources.sinks import read_published
from tossup.spec import DEFAULT_SPEC

PAGE_KEY = ["scrape_id", "scraped_at", "contest"]


@pytest.fixture(params=["hostile_tables", "sample"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def solve_exact_house_effects(data_dir: str) -> tuple[pd.Series, pd.Series]:
    margins = get_reference_frame("poll_margins", data_dir).dropna(subset="pollster")
    contests = pd.get_dummies(margins.contest)
    pollsters = pd.get_dummies(margins.pollster)
    design = np.hstack([contests, pollsters]).astype(float)
    n_contests = contests.shape[1]
    penalty = np.diag([0] * n_contests + [10] * pollsters.shape[1])
    solution = np.linalg.solve(design.T @ design + penalty, design.T @ margins.margin)
    return pd.Series(solution[:n_contests], contests.columns), pd.Series(
        solution[n_contests:], pollsters.columns
    )


def test_house_effects_and_levels_match_closed_form_solution(spark, data_dir, tmp_path):
    levels, effects = solve_exact_house_effects(data_dir)
    actual = to_pandas(
        learning.pollster_house_effects(spark, data_dir, str(tmp_path))
    ).set_index("pollster")
    assert actual.house_effect.to_dict() == pytest.approx(effects.to_dict(), abs=0.005)
    counts = (
        get_reference_frame("poll_margins", data_dir)
        .groupby("pollster")
        .contest.agg(["size", "nunique"])
    )
    assert (
        actual.loc[counts.index, ["questions", "contests"]].values == counts.values
    ).all()
    published = read_published(spark, f"{tmp_path}/pollster_house_effects").select(
        "contest", "level"
    )
    assert dict(collect_rows(published)) == pytest.approx(levels.to_dict(), abs=0.005)


def test_house_effects_converge_on_sparsely_connected_pollster_chain(spark, tmp_path):
    observations = [
        (i, i + offset, 9.0 * offset) for i in range(6) for offset in (0, 1)
    ] * 300
    rows = [
        row
        for question_id, (contest, pollster, margin) in enumerate(observations)
        for row in make_question_rows(
            question_id, 45 + margin, 45, state=f"C{contest}", pollster=f"P{pollster}"
        )
    ]
    data_dir = write_tables(tmp_path, polls=rows)
    actual = learning.pollster_house_effects(spark, data_dir).select(
        "pollster", "house_effect"
    )
    assert dict(collect_rows(actual)) == pytest.approx(
        solve_exact_house_effects(data_dir)[1].to_dict(), abs=0.005
    )


def test_poll_trend_matches_sequential_kalman_filter(spark, data_dir):
    margins = get_reference_frame("poll_margins", data_dir).dropna(
        subset=["end_day", "sample_size"]
    )
    expected = {}
    for contest, questions in margins.sort_values(["end_day", "question_id"]).groupby(
        "contest"
    ):
        level = variance = day = None
        for count, poll in enumerate(questions.itertuples(), start=1):
            noise_variance = 10_000 / poll.sample_size
            if day is None:
                level, variance = poll.margin, noise_variance
            else:
                variance += 0.25 * (poll.end_day - day).days
                gain = variance / (variance + noise_variance)
                level = level + gain * (poll.margin - level)
                variance = gain * noise_variance
            day = poll.end_day
            expected[contest, day] = (contest, day, count, level, variance)
    assert_same_rows(polls.poll_trend(spark, data_dir), expected.values())


def test_power_method_matches_bisection(spark, data_dir):
    fair_probs = get_reference_frame("fair_probabilities", data_dir).query(
        "belvane_prob < 1 and tarwick_prob < 1"
    )
    joined = fair_probs.merge(
        to_pandas(odds.power_fair_probabilities(spark, data_dir)),
        "outer",
        [*PAGE_KEY, "venue"],
    )
    low = np.zeros(len(joined))
    high = np.full(len(joined), 1e4)
    for _ in range(80):
        mid = (low + high) / 2
        too_low = joined.belvane_prob**mid + joined.tarwick_prob**mid > 1
        low = np.where(too_low, mid, low)
        high = np.where(too_low, high, mid)
    np.testing.assert_allclose(joined.exponent, low, rtol=1e-11)
    np.testing.assert_allclose(
        joined.power_prob, joined.belvane_prob**low, rtol=1e-11, equal_nan=False
    )


def test_venue_weights_match_reference_after_ten_iterations(spark, data_dir):
    fair_probs = get_reference_frame("fair_probabilities", data_dir)
    fair_probs = fair_probs[fair_probs.groupby(PAGE_KEY).venue.transform("size") >= 3]
    page_ids = fair_probs.groupby(PAGE_KEY).ngroup()
    weights = pd.Series(1.0, fair_probs.venue.unique())
    for _ in range(10):
        row_weights = fair_probs.venue.map(weights)
        consensus = (row_weights * fair_probs.fair_prob).groupby(page_ids).transform(
            "sum"
        ) / row_weights.groupby(page_ids).transform("sum")
        mse = ((fair_probs.fair_prob - consensus) ** 2).groupby(fair_probs.venue).mean()
        weights = 1 / (mse + 0.0001)
    expected = pd.concat(
        [fair_probs.groupby("venue").size(), mse**0.5, weights / weights.sum()], axis=1
    )
    assert len(expected) >= 3
    assert_same_rows(learning.venue_reliability(spark, data_dir), expected.itertuples())


def min_segmentation_cost(prices: np.ndarray) -> float:
    @cache
    def min_cost_from(start: int) -> float:
        ends = range(start + 1, len(prices) + 1)
        costs = (
            prices[start:end].var() * (end - start) + 0.01 + min_cost_from(end)
            for end in ends
        )
        return min(costs, default=0.0)

    return min_cost_from(0)


def test_regimes_cover_all_bars_at_minimum_cost(spark, data_dir):
    bars = (
        get_reference_frame("market_daily_bars", data_dir)
        .query("side == 'Belvane'")
        .sort_values("day")
    )
    regimes = to_pandas(learning.price_regimes(spark, data_dir)).sort_values(
        "first_day"
    )
    assert set(regimes.contest) == set(bars.contest)
    for contest, contest_bars in bars.groupby("contest"):
        segments = regimes[regimes.contest == contest]
        segment_prices = [
            contest_bars[contest_bars.day.between(s.first_day, s.last_day)].close_price
            for s in segments.itertuples()
        ]
        assert pd.concat(segment_prices).index.equals(contest_bars.index)
        assert list(segments.bars) == [len(prices) for prices in segment_prices]
        assert list(segments.mean_price) == pytest.approx(
            [prices.mean() for prices in segment_prices]
        )
        cost = sum(prices.var(ddof=0) * len(prices) + 0.01 for prices in segment_prices)
        assert cost == pytest.approx(
            min_segmentation_cost(contest_bars.close_price.to_numpy()), abs=1e-10
        )


def test_volume_estimates_are_within_tolerance_of_exact_counts(spark, data_dir):
    expected = {
        row[:3]: row[3:]
        for row in collect_rows(get_reference_table("exact_polling_volume", data_dir))
    }
    actual = {
        row[:3]: row[3:] for row in collect_rows(polls.polling_volume(spark, data_dir))
    }
    assert actual.keys() == expected.keys()
    assert all(
        actual[key] == pytest.approx(counts, rel=0.03)
        for key, counts in expected.items()
    )


def test_stratified_sample_is_uniform_deterministic_and_weighted(spark, sample):
    margins = get_reference_frame("poll_margins", sample).dropna(subset="pollster")
    margins["questions"] = margins.groupby("pollster").margin.transform("size")
    margins["late"] = margins.question_id > margins.groupby(
        "pollster"
    ).question_id.transform("median")
    sampled_df = polls.poll_review_sample(spark, sample)
    joined = to_pandas(sampled_df).merge(
        margins, on=["question_id", "pollster", "contest", "margin"]
    )
    assert joined.question_id.is_unique
    assert (
        joined.groupby("pollster")
        .size()
        .equals(margins.groupby("pollster").size().clip(upper=20))
    )
    np.testing.assert_allclose(
        joined.weight, joined.questions / joined.questions.clip(upper=20)
    )
    assert 0.43 < joined[joined.questions > 40].late.mean() < 0.57

    repartitioned_df = polls.poll_margins(spark, sample).repartition(5)
    assert_same_rows(review_sample(repartitioned_df), sampled_df)
    assert not review_sample(repartitioned_df, seed=1).exceptAll(sampled_df).isEmpty()


@pytest.mark.parametrize("block_rows", [10, 4_000])
def test_brier_intervals_match_reference_bootstrap(spark, data_dir, block_rows):
    cases = get_reference_frame("scored_cases", data_dir)
    losses = (
        ((cases.prob - cases.won) ** 2).groupby([cases.source, cases.contest]).mean()
    )
    scored_df = read_cases(spark, data_dir, DEFAULT_SPEC)
    actual = collect_rows(bootstrap.brier_intervals(scored_df, block_rows=block_rows))
    assert len(actual) == 4
    for source, n_contests, score, low, high in actual:
        source_losses = losses[source].to_numpy()
        means = (
            np.random.default_rng(1)
            .choice(source_losses, (40_000, len(source_losses)))
            .mean(axis=1)
        )
        bounds = np.percentile(means, [1, 5, 95, 99]) + [-1e-12, 1e-12, -1e-12, 1e-12]
        assert (n_contests, score) == (
            len(source_losses),
            pytest.approx(source_losses.mean()),
        )
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
    assert_same_rows(
        bootstrap.brier_intervals(scored_df.repartition(3), block_rows=block_rows),
        actual,
    )


def test_blend_weights_minimize_brier_score(spark, data_dir):
    actual = to_pandas(learning.blend_weights(spark, data_dir))
    cases = get_reference_frame("scored_cases", data_dir).eval("error = prob - won")
    errors = cases.pivot(index=["contest", "day"], columns="source", values="error")[
        actual.source
    ].values
    blend_errors = errors @ actual.weight.values
    assert actual.weight.min() >= 0 and actual.weight.sum() == pytest.approx(1)
    assert list(actual.cases) == [len(errors)] * 4
    np.testing.assert_allclose(actual.own_brier, (errors**2).mean(axis=0))
    np.testing.assert_allclose(actual.blend_brier, (blend_errors**2).mean())
    assert (errors.T @ blend_errors).min() >= blend_errors @ blend_errors - 1e-9


def test_identical_sources_can_be_blended():
    assert solve_simplex_weights(np.full((4, 4), 0.2)).sum() == pytest.approx(1)
    assert solve_simplex_weights(np.zeros((4, 4))).sum() == pytest.approx(1)


def test_calibration_curve_matches_pool_adjacent_violators(spark, data_dir):
    levels = sorted(collect_rows(get_reference_table("wins_by_price", data_dir)))
    pools = []
    for _, cases, wins in levels:
        pool = np.array([wins, cases, 1])
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    fitted = [wins / cases for wins, cases, n_levels in pools for _ in range(n_levels)]
    expected = [(*level, prob) for level, prob in zip(levels, fitted, strict=True)]
    assert_same_rows(learning.market_recalibration(spark, data_dir), expected)


def test_calibration_curve_handles_unseen_prices(table):
    curve_df = table("price_cents int, calibrated_prob double", [(60, 0.7), (20, 0.1)])
    expected = [(0.05, 0.1), (0.59, 0.1), (0.6, 0.7), (0.99, 0.7), (None, None)]
    prices_df = table("price double", [row[:1] for row in expected])
    assert_same_rows(apply_calibration_curve(prices_df, "price", curve_df), expected)


def reference_forecast_paths(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    daily_probs = get_reference_frame("daily_probabilities", data_dir).query(
        "source == 'model_a'"
    )
    probs = daily_probs.pivot(index="contest", columns="day", values="prob")
    return probs.sub(probs.mean(axis=1), axis=0).fillna(0), probs.count(axis=1)


def test_similar_contests_have_high_nearest_neighbor_recall(spark, data_dir):
    paths, _ = reference_forecast_paths(data_dir)
    distances = np.linalg.norm(paths.values[:, None] - paths.values, axis=2)
    actual = to_pandas(learning.similar_contests(spark, data_dir)).sort_values("place")
    contest_idx = paths.index.get_indexer(actual.contest)
    neighbor_idx = paths.index.get_indexer(actual.neighbor)
    assert list(actual.groupby("contest").neighbor.nunique()) == [5] * len(paths)
    assert (
        actual.groupby("contest").distance.is_monotonic_increasing.all()
        and (contest_idx != neighbor_idx).all()
    )
    np.testing.assert_allclose(
        actual.distance, distances[contest_idx, neighbor_idx], atol=1e-12
    )
    assert (actual.distance <= np.sort(distances)[contest_idx, 5] + 1e-9).mean() >= 0.95


def test_clusters_converge_with_inertia_comparable_to_kmeans_restarts(
    spark, sample, tmp_path
):
    paths, days_seen = reference_forecast_paths(sample)
    actual = (
        to_pandas(learning.contest_clusters(spark, sample, str(tmp_path)))
        .set_index("contest")
        .sort_index()
    )
    assert actual.days_seen.equals(days_seen) and set(actual.cluster_id) <= set(
        range(8)
    )

    def compute_distances(centroids: pd.DataFrame) -> np.ndarray:
        return np.linalg.norm(paths.values[:, None] - centroids.values, axis=2)

    cluster_means = paths.groupby(actual.cluster_id).mean()
    assigned_distances = np.linalg.norm(
        paths.values - cluster_means.loc[actual.cluster_id].values, axis=1
    )
    np.testing.assert_allclose(actual.distance, assigned_distances, atol=1e-12)
    assert (
        assigned_distances <= compute_distances(cluster_means).min(axis=1) + 1e-12
    ).mean() >= 0.95
    published = to_pandas(
        read_published(spark, f"{tmp_path}/contest_clusters")
    ).sort_values("cluster_id")
    np.testing.assert_allclose(np.stack(published.mean_path), cluster_means, atol=1e-12)

    for seed in range(10):
        centroids = paths.sample(8, random_state=seed)
        for _ in range(30):
            centroids = paths.groupby(
                compute_distances(centroids).argmin(axis=1)
            ).mean()
        assert (assigned_distances**2).sum() <= 1.25 * (
            compute_distances(centroids).min(axis=1) ** 2
        ).sum()
