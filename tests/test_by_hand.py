"""Small test cases with hand-calculated expected results. All data is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from math import log

import pytest

from tests import builders as make
from tests.support import assert_same_rows
from tossup.jobs import daily, odds, polls, report, scoring
from tossup.sources.sinks import publish
from tossup.spec import ContestSpec

SOURCES = ("market", "odds", "model_a", "model_b")


def october_date(day: int) -> date:
    return date(2020, 10, day)


@pytest.fixture
def study(spark, table, tmp_path):
    """Return a helper that publishes (source, contest, October day, prob) rows and runs a job."""

    def run_job(job, probabilities: list[tuple], outcomes: list[dict] = ()):
        rows = [
            (source, contest, october_date(day), prob)
            for source, contest, day, prob in probabilities
        ]
        daily_df = table("source string, contest string, day date, prob double", rows)
        publish(daily_df, f"{tmp_path}/daily", partition_by=["source", "day"])
        data_dir = make.write_tables(tmp_path, outcomes=outcomes)
        return job(spark, data_dir, published=f"{tmp_path}/daily")

    return run_job


def test_tipping_point_is_contest_with_median_elector(study):
    # Cumulative electors by descending probability: 5, 9, 12, 21 on day 1; 9, 14, 18, 21 on day 2.
    electors = {"A": 5, "B": 4, "C": 3, "D": 9}
    probabilities = [
        ("odds", c, 1, p) for c, p in zip("ABCD", (0.9, 0.7, 0.4, 0.2), strict=True)
    ]
    outcomes = [
        {"contest": contest, "electors": count} for contest, count in electors.items()
    ]
    actual = study(
        daily.tipping_point, [*probabilities, ("odds", "D", 2, 0.95)], outcomes
    )
    expected = [
        ("odds", october_date(1), "C", 0.4, 1, 21),
        ("odds", october_date(2), "A", 0.9, 1, 21),
    ]
    assert_same_rows(actual, expected)


def test_ratings_use_mean_of_latest_probability_per_source(study):
    probabilities = [
        *[("odds", "A", 1, 0.1), ("odds", "A", 2, 0.45), ("market", "A", 1, 0.55)],
        *[("odds", "B", 1, 0.6), ("odds", "C", 1, 0.2), ("model_a", "C", 1, 0.3)],
        ("model_b", "D", 1, 0.95),
    ]
    actual = study(daily.contest_ratings, probabilities)
    assert_same_rows(
        actual.select("contest", "mean_prob", "favorite", "rating", "sources_split"),
        [
            ("A", 0.5, None, "toss-up", True),
            ("B", 0.6, "Belvane", "lean", False),
            ("C", 0.25, "Tarwick", "likely", False),
            ("D", 0.95, "Belvane", "safe", False),
        ],
    )


def test_disagreement_period_spans_missing_days_and_ends_when_gap_closes(study):
    model_probs = {1: 0.6, 2: 0.7, 4: 0.59, 5: 0.35}
    probabilities = [
        ("market", "A", 1, 0.5),
        *(("model_a", "A", day, p) for day, p in model_probs.items()),
    ]
    assert_same_rows(
        study(daily.disagreement_spells, probabilities),
        [
            ("A", october_date(1), october_date(3), "model_higher", 3, 0.2, False),
            ("A", october_date(5), october_date(5), "market_higher", 1, 0.15, True),
        ],
    )


def test_freshness_counts_missing_days_and_missing_sources(study):
    probabilities = [
        *(("market", "A", day, 0.5) for day in (1, 2, 6)),
        ("odds", "A", 9, 0.5),
    ]
    actual = study(daily.source_freshness, probabilities)
    assert_same_rows(
        actual.select("source", "days_seen", "longest_gap", "days_behind"),
        [
            ("market", 3, 3, 3),
            ("odds", 1, 0, 0),
            *((m, 0, None, None) for m in SOURCES[2:]),
        ],
    )


def test_leaderboard_scores_only_cases_covered_by_all_sources(study):
    probabilities = [
        (source, "A", 1, p)
        for source, p in zip(SOURCES, (0.8, 0.5, 0.0, 0.9), strict=True)
    ]
    outcomes = [{"contest": contest, "winner": "Belvane"} for contest in "AB"]
    assert_same_rows(
        study(
            scoring.source_leaderboard,
            [*probabilities, ("market", "B", 1, 0.1)],
            outcomes,
        ),
        [
            ("market", 1, 0.04, -log(0.8), 1.0),
            ("odds", 1, 0.25, -log(0.5), 0.0),
            ("model_a", 1, 1.0, -log(0.001), 0.0),
            ("model_b", 1, 0.01, -log(0.9), 1.0),
            ("mean", 1, 0.2025, -log(0.55), 1.0),
        ],
    )


def test_venue_margin_is_sum_of_both_implied_probabilities(spark, tmp_path):
    # Booksums are 1/2 + 1/2, 4/5 + 1/4 and 3/4 + 1/2; the last scrape has only one valid quote.
    quote_pairs = [("1", "1/1"), ("1/4", "3"), ("1/3", "1"), ("2", "SP")]
    rows = [
        make.make_odds_line(
            scrape_id, scrape_id, quote, answer=answer, row_label=row_index
        )
        for scrape_id, quotes in enumerate(quote_pairs)
        for row_index, (answer, quote) in enumerate(
            zip(("Democrats", "Republicans"), quotes)
        )
    ]
    actual = odds.venue_margins(spark, make.write_tables(tmp_path, odds_scrapes=rows))
    rollup_keys = [("book_a", date(2020, 9, 28)), ("book_a", None), (None, None)]
    assert_same_rows(
        actual.select(
            "venue", "week", "pairs", "mean_booksum", "median_booksum", "min_booksum"
        ),
        [(*key, 3, 1.1, 1.05, 1.0) for key in rollup_keys],
    )


def test_legacy_report_differs_on_dates_invalid_quotes_and_null_sides(spark, tmp_path):
    contracts = make.make_contract("Democratic", 0.5), make.make_contract(None, 0.1)
    data_dir = make.write_tables(
        tmp_path,
        market_snapshots=[make.make_snapshot(1, 0, make.market("Arlo", *contracts))],
        model_a_runs=[
            make.make_model_a_run("Arlo", *run)
            for run in [("9/9/20", 0.3), ("11/2/20", 0.7)]
        ],
        odds_scrapes=[
            make.make_odds_line(1, 0, "1", "SP", "3.9/0"),
            make.make_odds_line(1, 0, "4", answer=None),
        ],
    )
    columns = ["side", "model_a_prob", "odds_prob"]
    current_df = report.comparison_report(spark, data_dir).select(columns)
    assert_same_rows(current_df, [("Belvane", 0.7, 0.5), (None, None, None)])
    # SP is coerced to 0/1 and 3.9/0 to 3/1, so the mean is (0.5 + 1 + 0.25) / 3.
    legacy_df = report.comparison_report_legacy(spark, data_dir).select(columns)
    assert_same_rows(legacy_df, [("Belvane", 0.3, 0.58), (None, None, 0.2)])


def test_additional_timestamp_formats_are_configurable(spark, tmp_path):
    # The first timestamp does not exist in the session time zone.
    timestamps = ["2020-10-04T02:30:15", "10/4/20 9:05", "soon"]
    rows = [
        row
        for n, ts in enumerate(timestamps)
        for row in make.make_question_rows(n, 50, 40, created_at=ts)
    ]
    spec = ContestSpec(time_formats=("yyyy-MM-dd'T'HH:mm:ss",))
    actual = polls.poll_margins(
        spark, make.write_tables(tmp_path, polls=rows), spec=spec
    )
    expected = [
        (0, datetime(2020, 10, 4, 2, 30, 15)),
        (1, datetime(2020, 10, 4, 9, 5)),
        (2, None),
    ]
    assert_same_rows(actual.select("question_id", "published_at"), expected)
