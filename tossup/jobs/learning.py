"""Jobs that fit models: house effects, weights, calibration curves, clusters and forecasts."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tossup.functions.dates import parse_date
from tossup.jobs.inputs import (
    read_bars,
    read_called_contests,
    read_cases,
    read_comparison,
    read_daily_probabilities,
    read_labels,
    read_margins,
)
from tossup.jobs.naming import rename_side_columns
from tossup.learning import (
    blend,
    bootstrap,
    forecasts,
    house_effects,
    linking,
    paths,
    recalibration,
    regimes,
    reliability,
    suspects,
)
from tossup.operators.reshape import union_by_name
from tossup.plans import daily, odds, poll_trends, polls, scoring, venues
from tossup.plans.labels import label_crosswalk, link_verdicts
from tossup.sources.archive import read_table, read_tables
from tossup.sources.scratch import (
    materialize,
    materialize_with,
    output_folder,
    shuffles_released,
)
from tossup.sources.sinks import publish
from tossup.spec import DEFAULT_SPEC, ContestSpec


def pollster_house_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Estimate each pollster's house effect and write each contest's adjusted mean margin."""
    cells = house_effects.aggregate_poll_cells(read_margins(spark, data_dir, spec))
    effects = house_effects.fit_house_effects(cells)
    adjusted_means = house_effects.compute_adjusted_contest_means(cells, effects)
    publish(adjusted_means, output_folder(spark, output_dir, "pollster_house_effects"))
    return effects


def venue_reliability(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Estimate each venue's reliability weight from its agreement with the weighted consensus."""
    scrapes = read_table(spark, data_dir, "odds_scrapes")
    fair_probs = venues.fair_probabilities(odds.odds_lines(scrapes, spec), spec)
    return reliability.estimate_venue_reliability(
        fair_probs, odds.venue_columns(scrapes)
    )


def price_regimes(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    penalty: float = 0.01,
) -> DataFrame:
    """Segment each contest's market history into stable price regimes."""
    bars = read_bars(spark, data_dir, spec)
    return regimes.detect_price_regimes(
        bars.filter(bars.side == spec.challenger.name), penalty
    )


def brier_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    seed: int = 0,
    published: str | None = None,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each source's Brier score by resampling contests."""
    return bootstrap.brier_intervals(
        read_cases(spark, data_dir, spec, published), seed=seed
    )


def blend_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    published: str | None = None,
) -> DataFrame:
    """Fit the ensemble weights for market, odds and both models with the best historical score."""
    return blend.blend_weights(read_cases(spark, data_dir, spec, published))


def market_recalibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Fit and save a monotonic price-to-win-rate calibration curve to correct long-shot bias."""
    bars = read_bars(spark, data_dir, spec)
    curve = recalibration.fit_calibration_curve(
        bars, read_called_contests(spark, data_dir, spec)
    )
    return publish(curve, output_folder(spark, output_dir, "market_recalibration"))


def similar_contests(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    count: int = 5,
    recall: float = 0.98,
) -> DataFrame:
    """Find each contest's nearest neighbors by forecast path, for imputing missing data."""
    return paths.find_similar_contests(
        _read_model_a_paths(spark, data_dir, spec), count, recall
    )


def contest_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    clusters: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Cluster contests with correlated forecast paths and write each cluster's centroid."""
    assignments = paths.assign_clusters(
        _read_model_a_paths(spark, data_dir, spec), clusters, seed
    )
    output_path = output_folder(spark, output_dir, "contest_clusters")
    return paths.compute_centroid_distances(
        assignments, publish(paths.compute_centroids(assignments), output_path)
    )


def learned_win_probability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    published: str | None = None,
) -> DataFrame:
    """Train a win probability model on all four sources and evaluate it on held-out contests."""
    comparison = read_comparison(spark, data_dir, spec, published)
    cases = forecasts.build_win_cases(
        comparison, read_called_contests(spark, data_dir, spec)
    )
    output_path = output_folder(spark, output_dir, "learned_win_probability")
    return forecasts.WIN_PROBABILITY.fit_and_score(cases, output_path).select(
        "contest", "day", "won", "baseline_prob", "learned_prob"
    )


def learned_vote_margin(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Train a vote margin model on all polls, using the latest poll as the baseline."""
    actual_margins = scoring.actual_margins(read_table(spark, data_dir, "outcomes"))
    cases = forecasts.build_margin_cases(
        read_margins(spark, data_dir, spec), actual_margins
    )
    output_path = output_folder(spark, output_dir, "learned_vote_margin")
    return forecasts.VOTE_MARGIN.fit_and_score(cases, output_path).select(
        "contest", "questions", "latest_margin", "actual_margin", "predicted_margin"
    )


def next_day_price(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    held_out_from: str = "2020-10-20",
    published: str | None = None,
) -> DataFrame:
    """Train a next-day price model on recent price changes and current gaps between sources."""
    holdout_start = date.fromisoformat(held_out_from)
    cases = forecasts.build_price_cases(
        read_daily_probabilities(spark, data_dir, spec, published), holdout_start
    )
    output_path = output_folder(spark, output_dir, "next_day_price")
    return forecasts.NEXT_PRICE.fit_and_score(cases, output_path).select(
        "contest", "day", "price", "next_price", "predicted_price"
    )


def suspect_polls(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Score each question for anomalies: swapped shares, wrong contest or implausible result."""
    polls_df, averages = read_tables(spark, data_dir, "polls", "poll_averages")
    questions = polls.poll_margins(polls_df, spec, check_shares=False)
    enriched_df = poll_trends.with_prior_average(
        questions, polls.average_margins(averages, spec)
    )
    combined_df = union_by_name(
        [enriched_df, polls.unpaired_questions(polls_df, questions, spec)]
    )
    return rename_side_columns(suspects.score_poll_anomalies(combined_df), spec)


def learned_contest_linking(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Link feed labels to market labels by string and numeric similarity, without repair rules."""
    feed_labels, market_labels = read_labels(spark, data_dir, spec)
    return _learn_label_links(spark, data_dir, spec, feed_labels, market_labels)


def link_rule_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compare learned links with the repair rules to check whether the rules can be retired.

    A quarter of model B's codes have their names masked and must be linked by numeric similarity.
    The links and the counts per verdict are written to the ``links`` and ``verdicts`` tables.
    """
    feed_labels, market_labels = read_labels(spark, data_dir, spec)
    market_labels = materialize(market_labels)
    is_held_out = F.expr("feed = 'model_b' AND left(md5(raw_label), 1) < '4'")
    crosswalk = materialize(
        label_crosswalk(feed_labels, market_labels).withColumn("held_out", is_held_out)
    )
    masked_labels = crosswalk.withColumn(
        "contest", F.when(~F.col("held_out"), F.col("contest"))
    )

    output_path = output_folder(spark, output_dir, "link_rule_audit")
    links = publish(
        _learn_label_links(spark, data_dir, spec, masked_labels, market_labels),
        f"{output_path}/links",
    )
    verdicts = link_verdicts(crosswalk, links)
    counts = verdicts.groupBy("feed", "held_out", "verdict").agg(
        F.expr("count(*) AS labels")
    )
    publish(counts, f"{output_path}/verdicts")
    return verdicts


def _learn_label_links(
    spark: SparkSession,
    data_dir: str,
    spec: ContestSpec,
    of_feeds: DataFrame,
    of_market: DataFrame,
) -> DataFrame:
    """Link labels with all repairs disabled except model B's code-to-name lookup."""
    label_text_expr = "if(feed = 'model_b', contest, raw_label) AS spelled"
    labels = of_feeds.selectExpr("feed", "raw_label", label_text_expr).union(
        of_market.selectExpr("'market'", "contest", "contest")
    )
    raw_spec = replace(
        spec, poll_contest_rules=(), model_a_contest_rules=(), odds_contest_rules=()
    )
    with shuffles_released(spark):
        return linking.link_labels(
            labels, _read_leads_by_label(spark, data_dir, raw_spec)
        )


def _read_model_a_paths(
    spark: SparkSession, data_dir: str, spec: ContestSpec
) -> DataFrame:
    runs = read_table(spark, data_dir, "model_a_runs")
    return paths.build_forecast_paths(daily.daily_model_a_probabilities(runs, spec))


def _read_leads_by_label(
    spark: SparkSession, data_dir: str, raw: ContestSpec
) -> DataFrame:
    """Return the challenger's margin per feed, raw label and day, falling back to log odds.

    Win probabilities saturate in lopsided contests, so a model's probabilities are used only if
    it has no margins.
    """
    table_names = ("model_a_runs", "model_b_runs", "poll_averages")
    model_a, model_b, averages = read_tables(spark, data_dir, *table_names)
    identity_mapping = model_b.selectExpr(
        "state AS code", "state AS contest"
    ).distinct()
    daily_probs = read_daily_probabilities(spark, data_dir, raw, codes=identity_mapping)
    main_runs = model_a.filter(F.col("branch") == raw.model_a_branch)
    margins = {
        "model_a": main_runs.select(
            "state", parse_date("modeldate"), F.expr("voteshare_chal - voteshare_inc")
        ),
        "model_b": model_b.select(
            "state", parse_date("date"), F.expr("200 * projected_vote_mean - 100")
        ),
        "polls": read_margins(spark, data_dir, raw).select(
            "contest", "end_day", "margin"
        ),
        "averages": polls.average_margins(averages, raw),
    }
    columns = ("feed", "raw_label", "day", "value")
    leads = union_by_name(
        df.select(F.lit(feed), "*").toDF(*columns) for feed, df in margins.items()
    )
    leads, metrics = materialize_with(
        leads.filter("abs(value) <= 100"), F.expr("collect_set(feed) AS feeds")
    )
    log_odds = daily_probs.selectExpr(
        "source", "contest", "day", "ln((prob + 0.002) / (1.002 - prob))"
    )
    return leads.union(log_odds.filter(~F.col("source").isin(metrics["feeds"])))
