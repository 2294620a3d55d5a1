"""Evaluate the ML models on held-out data. All data generated here is synthetic."""

from __future__ import annotations

from datetime import date
from hashlib import md5
from math import nan
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import builders as make
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    get_reference_frame,
    get_reference_table,
)
from tossup.jobs import learning
from tossup.jobs.inputs import read_daily_probabilities
from tossup.learning import forecasts
from tossup.sources.scratch import materialize
from tossup.sources.sinks import read_published
from tossup.sources.versions import current_path
from tossup.spec import DEFAULT_SPEC

HOLDOUT_PREDICATE = "md5(contest) < '4'"


def mse(predicted: pd.Series, actual: pd.Series) -> float:
    assert predicted.notna().all()
    return ((predicted - actual) ** 2).mean()


def read_scores(spark, model_dir: Path) -> dict[str, float]:
    scores_df = spark.read.parquet(f"{current_path(spark, str(model_dir))}/scores")
    return dict(collect_rows(scores_df.select("predictor", "mse")))


def copy_with_replaced_table(
    data_dir: str, target_dir: Path, table_name: str, replacement: pa.Table
) -> str:
    """Symlink the tables in ``data_dir`` into ``target_dir``, replacing one of them."""
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem != table_name:
            (target_dir / path.name).symlink_to(path)
    pq.write_table(replacement, target_dir / f"{table_name}.parquet")
    return str(target_dir)


@pytest.fixture
def other_outcomes(sample, tmp_path) -> str:
    """Return a copy of the sample data directory with altered outcomes for held-out contests."""
    target_dir = tmp_path / "other"
    target_dir.mkdir()
    for path in Path(sample).glob("*.parquet"):
        if path.stem != "outcomes":
            (target_dir / path.name).symlink_to(path)
    altered_outcomes_sql = f"""
        SELECT * REPLACE (
            if({HOLDOUT_PREDICATE} AND winner = 'Belvane', 'Tarwick', winner) AS winner,
            if({HOLDOUT_PREDICATE}, dem_pct - 20, dem_pct) AS dem_pct)
        FROM outcomes"""
    pq.write_table(
        run_sql(altered_outcomes_sql, sample), target_dir / "outcomes.parquet"
    )
    return str(target_dir)


def test_win_model_is_comparable_to_baseline_without_label_leakage(
    spark, sample, other_outcomes, tmp_path
):
    predictions_df = learning.learned_win_probability(spark, sample, str(tmp_path))
    assert_same_rows(
        predictions_df.drop("learned_prob"),
        get_reference_table("held_out_wins", sample),
    )

    pdf = predictions_df.toArrow().to_pandas()
    scores = {
        "model": mse(pdf.learned_prob, pdf.won),
        "baseline": mse(pdf.baseline_prob, pdf.won),
    }
    assert (
        pdf.learned_prob.between(0, 1).all()
        and scores["model"] <= 1.05 * scores["baseline"]
    )
    assert read_scores(spark, tmp_path / "learned_win_probability") == pytest.approx(
        scores
    )
    assert_same_rows(
        learning.learned_win_probability(spark, other_outcomes).drop("won"),
        predictions_df.drop("won"),
    )


def test_win_model_learns_which_source_is_predictive(table, tmp_path):
    rng = Random(0)
    outcomes = {f"C{i}": float(rng.random() < 0.5) for i in range(2_000)}
    rows = [
        (contest, date(2020, 10, 1), rng.random(), rng.random(), 0.1 + 0.8 * won, None)
        for contest, won in outcomes.items()
    ]
    prob_schema = (
        "market_prob double, odds_prob double, model_a_prob double, model_b_prob double"
    )
    comparison_df = table(f"contest string, day date, {prob_schema}", rows)
    examples_df = forecasts.build_win_cases(
        comparison_df, table("contest string, won double", outcomes.items())
    )
    pdf = (
        forecasts.WIN_PROBABILITY.fit_and_score(examples_df, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert set(pdf.contest) == {
        name for name in outcomes if md5(name.encode()).hexdigest() < "4"
    }
    assert mse(pdf.learned_prob, pdf.won) < 0.5 * mse(pdf.baseline_prob, pdf.won)


def test_margin_model_beats_latest_poll_without_label_leakage(
    spark, sample, other_outcomes, tmp_path
):
    predictions_df = learning.learned_vote_margin(spark, sample, str(tmp_path))
    assert_same_rows(
        predictions_df.drop("predicted_margin"),
        get_reference_table("held_out_margins", sample),
    )

    pdf = predictions_df.toArrow().to_pandas()
    actual = pdf.actual_margin
    scores = {
        "model": mse(pdf.predicted_margin, actual),
        "baseline": mse(pdf.latest_margin, actual),
    }
    assert scores["model"] <= 0.9**2 * scores["baseline"]
    assert read_scores(spark, tmp_path / "learned_vote_margin") == pytest.approx(scores)
    altered_holdout_df = learning.learned_vote_margin(spark, other_outcomes)
    assert_same_rows(
        altered_holdout_df.drop("actual_margin"), predictions_df.drop("actual_margin")
    )


def test_margin_model_learns_systematic_polling_bias_despite_dirty_data(
    spark, tmp_path
):
    rng, rows, outcomes = Random(0), [], []
    for contest_idx in range(400):
        lead = rng.uniform(-20, 20)
        share = rng.choice([50 + lead] * 30 + [None, nan])
        outcomes.append({"contest": f"C{contest_idx}", "dem_pct": share, "rep_pct": 50})
        for poll_idx in range(rng.randint(1, 4)):
            overrides = {
                "state": f"C{contest_idx}",
                "pollster": rng.choice(["Acme", "Bolt", None]),
                "sample_size": rng.choice([800, 0, None]),
                "end_date": rng.choice(
                    ["10/1/20", "10/20/20", "1/1/1999", "TBD", None]
                ),
            }
            rows += make.make_question_rows(
                10 * contest_idx + poll_idx,
                51 + lead + rng.gauss(0, 1),
                45,
                **overrides,
            )
    data_dir = make.write_tables(tmp_path, polls=rows, outcomes=outcomes)
    predictions_df = learning.learned_vote_margin(spark, data_dir)
    assert_same_rows(
        predictions_df.drop("predicted_margin"),
        get_reference_table("held_out_margins", data_dir),
    )
    pdf = predictions_df.toArrow().to_pandas()
    assert mse(pdf.predicted_margin, pdf.actual_margin) < 2
    assert mse(pdf.latest_margin, pdf.actual_margin) > 30


def test_price_model_learns_that_market_lags_forecast(spark, tmp_path):
    rng, snapshots, runs = Random(0), [], []
    for contest in map(str, range(40)):
        price = 0.5
        for day in range(10, 25):
            win_prob = rng.uniform(0.1, 0.9)
            quoted_price = rng.choice([price] * 12 + [None, nan, 0.0])
            snapshots.append(
                make.make_tick(len(snapshots), 24 * day, quoted_price, contest)
            )
            runs.append(make.make_model_a_run(contest, f"10/{day + 1}/20", win_prob))
            price = (price + win_prob) / 2
    data_dir = make.write_tables(
        tmp_path, market_snapshots=snapshots, model_a_runs=runs
    )
    predictions_df = learning.next_day_price(spark, data_dir)
    assert_same_rows(
        predictions_df.drop("predicted_price"),
        get_reference_table("held_out_prices", data_dir),
    )
    pdf = predictions_df.toArrow().to_pandas()
    assert mse(pdf.predicted_price, pdf.next_price) < 0.1 * mse(
        pdf.price, pdf.next_price
    )


def test_clustering_recovers_known_groups_despite_dirty_data(spark, tmp_path):
    slopes = {"rising": 0.04, "falling": -0.04, "flat": 0.0}
    runs = [
        make.make_model_a_run(
            f"{trend} {i}", f"10/{day}/20", 0.4 + i / 50 + slope * day
        )
        for trend, slope in slopes.items()
        for i in range(10)
        for day in range(1, 9)
    ]
    edge_case_runs = [
        make.make_model_a_run("flat once", "10/1/20", 0.9),
        make.make_model_a_run("flat 0", "10/2/20", 55.0),
        make.make_model_a_run("undated", "TBD", 0.5),
        make.make_model_a_run(None, "10/1/20", 0.5),
    ]
    data_dir = make.write_tables(
        tmp_path, model_a_runs=runs + runs[:9] + edge_case_runs
    )
    assignments = collect_rows(learning.contest_clusters(spark, data_dir, clusters=3))
    trend_clusters = {
        (contest.split()[0], cluster) for contest, _, cluster, _ in assignments
    }
    assert len(assignments) == 31 and sorted(
        cluster for _, cluster in trend_clusters
    ) == [0, 1, 2]
    assert max(distance for *_, distance in assignments) < 1e-9


def test_price_model_beats_persistence_baseline(spark, sample):
    predictions_df = learning.next_day_price(spark, sample)
    assert_same_rows(
        predictions_df.drop("predicted_price"),
        get_reference_table("held_out_prices", sample),
    )
    pdf = predictions_df.toArrow().to_pandas()
    assert pdf.predicted_price.between(0, 1).all()
    assert mse(pdf.predicted_price, pdf.next_price) < mse(pdf.price, pdf.next_price)


def test_price_features_do_not_leak_future_data(spark, sample):
    daily_df = materialize(read_daily_probabilities(spark, sample, DEFAULT_SPEC))
    cutoff = date(2020, 10, 10)
    altered_df = daily_df.selectExpr(
        "source", "contest", "day", f"if(day > '{cutoff}', 0.5, prob) AS prob"
    )
    before_df, after_df = (
        forecasts.build_price_cases(df, cutoff)
        .where(f"day <= '{cutoff}'")
        .drop("next_price")
        for df in (daily_df, altered_df)
    )
    assert_same_rows(after_df, before_df)


def test_flags_injected_anomalies_but_not_valid_polls(spark, tmp_path):
    rng = np.random.default_rng(0)
    rows = []
    labels = {}
    leads = rng.uniform(12, 35, 60) * rng.choice([-1, 1], 60)
    for question_id in range(3_000):
        lead = leads[question_id % 60]
        pollster = question_id % 7
        margin = lead + 2 * (pollster - 3) + rng.normal(0, 3.5)
        shares = [47 + margin / 2, 47 - margin / 2]
        labels[question_id] = rng.choice(
            ["ordinary", "swapped", "wrong_contest", "implausible"],
            p=[0.94, *[0.02] * 3],
        )
        shift = 15 * np.sign(lead)
        shares = {
            "swapped": shares[::-1],
            "wrong_contest": [shares[0] + shift, shares[1] - shift],
            "implausible": [shares[0] * rng.choice([10, 0.01]), shares[1]],
        }.get(labels[question_id], shares)
        overrides = {
            "state": f"C{question_id % 60}",
            "pollster": f"P{pollster}",
            "sample_size": 800,
        }
        rows += make.make_question_rows(question_id, *shares, **overrides)
    rows += make.make_question_rows(9_999, 70, 24, state="Polled once")
    labels[9_999] = "ordinary"

    pdf = (
        learning.suspect_polls(spark, make.write_tables(tmp_path, polls=rows))
        .toArrow()
        .to_pandas()
    )
    expected = pdf.question_id.map(labels)
    assert len(pdf) == len(labels) and pdf.suspicion.between(0, 1).all()
    assert pdf.is_suspect.equals(pdf.verdict != "ordinary")
    assert (pdf.verdict == expected).groupby(expected).mean().min() >= 0.9
    assert pdf.is_suspect[expected == "ordinary"].mean() < 0.005
    assert not pdf.is_suspect[pdf.question_id == 9_999].any()


def test_flags_detectable_anomalies_injected_into_sample(spark, sample, tmp_path):
    # Inject errors: swap the sides of 1 in 53 questions and shift another's margin by 18 points.
    corrupted_polls_sql = """
        SELECT * REPLACE (
            if(question_id % 53 = 0,
               MAP {'Belvane': 'Tarwick', 'Tarwick': 'Belvane'}[answer], answer)
                AS answer,
            pct + if(question_id % 53 = 1, if(answer = 'Belvane', 9, -9), 0) AS pct)
        FROM polls"""
    data_dir = copy_with_replaced_table(
        sample, tmp_path, "polls", run_sql(corrupted_polls_sql, sample)
    )
    pdf = learning.suspect_polls(spark, data_dir).toArrow().to_pandas()
    assert set(get_reference_frame("latest_polls", data_dir).question_id) <= set(
        pdf.question_id
    )

    pdf = pdf[pdf.verdict != "incomplete"].dropna(subset="expected_margin")
    bucket = pdf.question_id % 53
    lead = pdf.expected_margin.abs()
    assert pdf.is_suspect[(bucket == 0) & (lead >= 10)].mean() >= 0.9
    assert pdf.is_suspect[(bucket == 0) & lead.between(6, 10)].mean() >= 0.5
    assert pdf.is_suspect[bucket == 1].mean() >= 0.85
    assert pdf.is_suspect[(bucket > 1) & (pdf.verdict != "implausible")].mean() < 0.015


def test_links_held_out_codes_using_only_probabilities(spark, sample, tmp_path):
    codes = pq.read_table(f"{sample}/contest_codes.parquet")
    is_held_out = np.arange(len(codes)) % 4 == 0
    data_dir = copy_with_replaced_table(
        sample, tmp_path, "contest_codes", codes.filter(~is_held_out)
    )
    links = learning.learned_contest_linking(spark, data_dir).where("feed = 'model_b'")
    links = dict(collect_rows(links.select("raw_label", "contest")))
    held_out = collect_rows(codes.filter(is_held_out).select(["code", "contest"]))
    num_correct = sum(links.get(code) == contest for code, contest in held_out)
    assert num_correct >= 0.95 * sum(
        links.get(code) is not None for code, _ in held_out
    )
    market_contests = set(get_reference_frame("market_prices", sample).contest)
    assert num_correct >= 0.8 * sum(
        contest in market_contests for _, contest in held_out
    )


def test_links_labels_by_string_and_probability_similarity(spark, tmp_path):
    rng = np.random.default_rng(0)
    random_names = [
        "".join(rng.choice(list("bcdfghklmnprstvz"), 9)).title() for _ in range(60)
    ]
    expected_links = {
        "ÉLAN\N{NO-BREAK SPACE}BAY ": "Elan Bay",
        "Corvale CD-2": "Corvale-02",
        "Nebrova CD-1": "NE-01",
        "Wexford State": "Wexford",
        "Wexford Qz": "QZ",
        "Marlin": "Marlon",
        "Merlon": "Merlin",
        "ZQ7": "Hidden Cove",
        "Nowhere At All": None,
    }
    contests = [*random_names, "Corvale-01", *filter(None, expected_links.values())]
    random_walks = {
        name: rng.uniform(-2, 2) + rng.normal(0, 0.4, 9).cumsum()
        for name in [*contests, None]
    }
    probs = {name: 1 / (1 + np.exp(-walk)) for name, walk in random_walks.items()}
    contest_weeks = [(name, week) for name in contests for week in range(9)]
    runs = [
        make.make_model_a_run(
            label,
            f"{make.make_timestamp(168 * week):%Y-%m-%d}",
            probs[name][week] ** rng.uniform(0.97, 1.03),
        )
        for label, name in [
            *expected_links.items(),
            *zip(random_names, random_names, strict=True),
        ]
        for week in range(9)
    ]
    snapshots = [
        make.make_tick(n, 168 * week, probs[name][week], name)
        for n, (name, week) in enumerate(contest_weeks)
    ]
    data_dir = make.write_tables(
        tmp_path, market_snapshots=snapshots, model_a_runs=runs
    )
    links = dict(
        collect_rows(
            learning.learned_contest_linking(spark, data_dir).select(
                "raw_label", "contest"
            )
        )
    )
    assert links == {**expected_links, **{name: name for name in random_names}}


def test_linking_matches_normalization_rules_and_improves_coverage(spark, sample):
    links = learning.learned_contest_linking(spark, sample).toArrow().to_pandas()
    merged = get_reference_frame("label_crosswalk", sample).merge(
        links, "outer", ["feed", "raw_label"]
    )
    rule_matches = merged[merged.in_market]
    assert (rule_matches.contest_x == rule_matches.contest_y).mean() >= 0.99
    assert merged[~merged.in_market].contest_y.notna().mean() >= 0.6


def test_audit_compares_learned_links_with_rules_and_held_out_codes(
    spark, sample, tmp_path
):
    audit = learning.link_rule_audit(spark, sample, str(tmp_path)).toArrow().to_pandas()
    audit = get_reference_frame("label_crosswalk", sample).merge(
        audit, "outer", indicator="found_in"
    )
    assert (audit.found_in == "both").all()
    assert audit.rule_contest.equals(audit.contest.where(audit.in_market, None))
    assert (audit.verdict == "unchecked").equals(~audit.in_market)
    checked = audit[audit.in_market]
    assert (checked.verdict == "agrees").equals(
        checked.linked_contest == checked.rule_contest
    )

    normalized = checked[
        (checked.feed != "model_b") & (checked.raw_label != checked.rule_contest)
    ]
    matching_labels = set(normalized.raw_label[normalized.verdict == "agrees"])
    assert (normalized.verdict == "agrees").mean() >= 0.95 and {
        "Washington-Dc",
        "ME-1",
    } <= matching_labels
    held_out_verdicts = checked.verdict[checked.held_out]
    assert (held_out_verdicts == "agrees").mean() >= 0.7 and (
        held_out_verdicts == "conflicts"
    ).mean() <= 0.1

    links = (
        read_published(spark, f"{tmp_path}/link_rule_audit/links").toArrow().to_pandas()
    )
    assert set(
        links.merge(audit[audit.held_out], on=["feed", "raw_label"]).spelling
    ) == {"unlike"}
    counts = audit.groupby(["feed", "held_out", "verdict"]).size()
    published_df = read_published(spark, f"{tmp_path}/link_rule_audit/verdicts")
    assert_same_rows(published_df, [(*key, count) for key, count in counts.items()])
