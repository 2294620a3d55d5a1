"""Test the files that jobs write and results with data-dependent schemas."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from tests import builders as make
from tests.support import assert_same_rows, collect_rows
from tossup.jobs import daily, odds, quality, scoring, steps
from tossup.sources.sinks import read_published
from tossup.sources.versions import current_path

ODDS_LINES = [
    make.make_odds_line(1, 0, "7", None, None, "SP", state="Bex-Hill"),
    make.make_odds_line(1, 0, "7", None, None, "SP", state="Bex-Hill"),
    make.make_odds_line(2, 0, None, "3", answer="\n\n"),
]


def test_writes_only_quoted_venues_and_preserves_column_order(spark, tmp_path):
    data_dir = make.write_tables(tmp_path, odds_scrapes=ODDS_LINES)
    odds.live_venues(spark, data_dir, data_dir)
    live_df = read_published(spark, f"{data_dir}/live_venues")
    assert (
        live_df.columns[3:] == ["answer", "book_a", "10 bet.eu", "state"]
        and live_df.count() == 2
    )

    odds.venue_probabilities(spark, data_dir, data_dir)
    wide_df = read_published(spark, f"{data_dir}/venue_probabilities")
    assert wide_df.columns[5:] == ["book_a_imp_prob", "10 bet.eu_imp_prob"]
    assert_same_rows(
        wide_df, [(1, make.make_timestamp(0), 0, "Bex Hill", "Belvane", 0.12, None)]
    )


def test_odds_steps_select_columns_and_normalize_labels(spark, tmp_path):
    data_dir = make.write_tables(tmp_path, odds_scrapes=ODDS_LINES)
    scrapes = pq.read_table(f"{data_dir}/odds_scrapes.parquet")
    pruned_df = steps.odds_without_empty_columns(spark, data_dir)
    assert_same_rows(pruned_df, scrapes.drop_columns(["divider", "exchange_1"]))
    exchanges = scrapes.select(
        ["scrape_id", "row_label", "answer", "exchange_1", "state"]
    )
    assert_same_rows(steps.exchange_quotes(spark, data_dir), exchanges)
    labels = [(1, 0, "Bex-Hill", "Bex Hill", "Democrats", "Belvane")] * 2
    assert_same_rows(steps.odds_labels(spark, data_dir), labels)


def test_validation_routes_every_row_to_clean_or_quarantine(spark, tmp_path):
    valid = make.make_model_b_run("AZ", "10/1/20", 0.5)
    invalid = make.make_model_b_run(None, "soon", 55.0)
    data_dir = make.write_tables(tmp_path, model_b_runs=[valid, valid, valid, invalid])
    quality.feed_validation(spark, data_dir, data_dir)
    output_dir = current_path(spark, f"{data_dir}/feed_validation")
    clean_df = spark.read.parquet(f"{output_dir}/model_b_runs/verdict=clean")
    assert_same_rows(
        clean_df.drop("failed_rules", "copies"),
        make.make_arrow_table("model_b_runs", [valid]),
    )
    quarantine_df = spark.read.parquet(f"{output_dir}/model_b_runs/verdict=quarantine")
    assert_same_rows(
        quarantine_df.select("state", "failed_rules", "copies"),
        [("AZ", ["repeat"], 2), (None, ["no_state", "bad_value", "bad_date"], 1)],
    )


def test_brier_series_is_published_as_csv_in_date_order(spark, tmp_path):
    data_dir = make.write_tables(
        tmp_path,
        model_b_runs=[
            make.make_model_b_run("A", "2020-10-01", 0.5),
            make.make_model_b_run("A", "09/08/20", 0.75),
        ],
        contest_codes=[{"code": "A", "contest": "Arlo"}],
        outcomes=[{"contest": "Arlo", "winner": "Belvane"}],
    )
    scoring.brier_by_date(spark, data_dir, data_dir)
    (csv_path,) = Path(data_dir).glob("brier_by_date/*/csv/*.csv")
    assert csv_path.read_text() == "date,brier_score\n9/8/2020,0.0625\n10/1/2020,0.25\n"


def test_daily_probabilities_can_be_read_by_source_and_day(
    spark, hostile_tables, tmp_path
):
    result_df = daily.daily_probabilities(spark, hostile_tables, str(tmp_path))
    predicate = "source = 'odds' AND day = '2020-10-03'"
    stored_df = read_published(spark, f"{tmp_path}/daily_probabilities").select(
        result_df.columns
    )
    assert collect_rows(stored_df.filter(predicate))
    assert_same_rows(stored_df.filter(predicate), result_df.filter(predicate))
