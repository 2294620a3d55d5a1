"""Jobs that evaluate forecasts, polls and venues against actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tossup.incremental.brier_series import BrierSeries
from tossup.jobs.inputs import (
    load_downloads,
    read_bars,
    read_called_contests,
    read_cases,
    read_daily_probabilities,
    read_fair_probabilities,
    read_margins,
)
from tossup.plans import daily, scoring
from tossup.sources.archive import read_codes, read_table, read_tables
from tossup.sources.feed_store import with_null_file_metadata
from tossup.sources.scratch import output_folder
from tossup.sources.sinks import publish_report
from tossup.spec import DEFAULT_SPEC, ContestSpec


def brier_by_date(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compute model B's daily Brier score and publish the series as Parquet and CSV."""
    runs = read_table(spark, data_dir, "model_b_runs")
    codes = read_codes(spark, data_dir, spec)
    daily_probs = daily.daily_model_b_probabilities(runs, codes)
    return publish_report(
        scoring.brier_by_date(daily_probs, read_called_contests(spark, data_dir, spec)),
        output_folder(spark, output_dir, "brier_by_date"),
        sort_by=["day"],
        csv_columns=[
            "concat_ws('/', month(day), day(day), year(day)) AS date",
            "brier_score",
        ],
    )


def brier_series_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Upsert scores from newly downloaded archives into model B's stored Brier series.

    If no series is stored yet, it is first built from the archived runs.
    """
    runs = read_table(spark, data_dir, "model_b_runs")
    codes = read_codes(spark, data_dir, spec)
    output_path = output_folder(spark, output_dir, "brier_series_append")
    series = BrierSeries(
        output_path, codes, read_called_contests(spark, data_dir, spec)
    )
    if not series.exists():
        series.merge(with_null_file_metadata(runs))
    store = load_downloads(spark, data_dir, output_dir, spec, ["model_b"])
    series.merge(store.dated_table("model_b"))
    return series.read()


def brier_by_source(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    published: str | None = None,
) -> DataFrame:
    """Compute daily Brier scores for the market, odds and both models on the same contests."""
    return scoring.brier_by_source(read_cases(spark, data_dir, spec, published))


def source_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    published: str | None = None,
) -> DataFrame:
    """Evaluate the four sources and their mean over the whole campaign."""
    return scoring.source_leaderboard(read_cases(spark, data_dir, spec, published))


def calibration_table(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    published: str | None = None,
) -> DataFrame:
    """Compare each source's predicted probabilities with observed win rates in ten bins."""
    called_contests = read_called_contests(spark, data_dir, spec)
    return scoring.calibration_table(
        read_daily_probabilities(spark, data_dir, spec, published), called_contests
    )


def pollster_accuracy(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Score each pollster by its polling error against the actual results."""
    outcomes = read_table(spark, data_dir, "outcomes")
    return scoring.pollster_accuracy(read_margins(spark, data_dir, spec), outcomes)


def interval_coverage(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute how often each model's prediction interval contained the actual vote share."""
    *runs, outcomes = read_tables(
        spark, data_dir, "model_a_runs", "model_b_runs", "outcomes"
    )
    return scoring.interval_coverage(
        *runs, read_codes(spark, data_dir, spec), outcomes, spec
    )


def venue_accuracy(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Score each venue's closing odds, with the all-venue mean on the same contests as baseline."""
    fair_probs = read_fair_probabilities(spark, data_dir, spec)
    return scoring.venue_accuracy(
        fair_probs, read_called_contests(spark, data_dir, spec)
    )


def edge_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    published: str | None = None,
) -> DataFrame:
    """Backtest buying a side whenever its odds-implied or model probability exceeds its price."""
    bars = read_bars(spark, data_dir, spec)
    called_contests = read_called_contests(spark, data_dir, spec)
    return scoring.edge_returns(
        bars,
        read_daily_probabilities(spark, data_dir, spec, published),
        called_contests,
        spec,
    )
