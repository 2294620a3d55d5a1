"""Individual steps of the comparison report, each run in isolation on a full feed.

Use these to inspect intermediate results when debugging a value in the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tossup.functions.dates import parse_date, parse_timestamp
from tossup.functions.numbers import coerce_int, nan_to_null, round_half_even, row_mean
from tossup.functions.odds import implied_probability
from tossup.functions.text import extract_between, split_once, strip_whitespace
from tossup.jobs.inputs import read_feeds
from tossup.jobs.market import flatten_markets, market_prices
from tossup.operators import columns, filters, groups, joins, reshape
from tossup.plans import market, models, odds, polls, report
from tossup.sources import csv_files, json_files, sinks
from tossup.sources.archive import read_codes, read_downloads, read_table, read_tables
from tossup.sources.feed_store import feed_layouts
from tossup.sources.folders import is_folder
from tossup.sources.landing import land_files
from tossup.sources.scratch import materialize, output_folder, scratch_folder
from tossup.spec import DEFAULT_SPEC, ContestSpec

_POLL_RESULT_COLUMNS = ("question_id", "state", "pollster", "answer", "pct")


# File I/O


def scanned_market_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read contracts directly from the market JSON files, without loading them into a table."""
    return _replace_path_with_file_name(
        json_files.scan_json_feed(
            spark, _prepare_landing_dir(spark, data_dir, "market")
        )
    )


def scanned_poll_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records directly from the poll CSV files, without loading them into a table."""
    column_types = feed_layouts()["polls"].columns
    return _replace_path_with_file_name(
        csv_files.scan_csv(
            spark, _prepare_landing_dir(spark, data_dir, "polls"), column_types
        )
    )


def scanned_odds_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the odds CSV files as one row per quote, using the column header as the venue."""
    column_types = feed_layouts()["odds"].columns
    lines = csv_files.scan_csv_indexed(
        spark, _prepare_landing_dir(spark, data_dir, "odds"), column_types
    )
    return _replace_path_with_file_name(
        lines.selectExpr("path", *column_types, "inline(extras) AS (venue, quote)")
    )


def scanned_model_b_archives(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Read records directly from model B's ZIP archives, without loading them into a table."""
    folder = _prepare_landing_dir(spark, data_dir, "model_b")
    column_types = feed_layouts()["model_b"].columns
    return _replace_path_with_file_name(
        csv_files.scan_zip_csv(spark, folder, spec.model_b_member, column_types)
    )


def exported_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Export the full price history as sorted Parquet and CSV, using the report writer."""
    folder = output_folder(spark, output_dir, "exported_prices")
    sort_keys = [*report.KEY, "fetched_at"]
    return sinks.publish_report(
        market_prices(spark, data_dir, spec=spec), folder, sort_keys
    )


# Market data


def listed_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per snapshot and market, with its contract count."""
    markets = market.explode_markets(read_table(spark, data_dir, "market_snapshots"))
    return markets.withColumn("contracts", F.array_size("contracts"))


def election_markets(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Filter to markets whose name contains all of ``spec.market_markers``."""
    markets = listed_markets(spark, data_dir)
    return filters.filter_contains(markets, "market_name", spec.market_markers)


def market_name_cuts(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Extract the raw text between the contest delimiters in each market name."""
    raw_contest = extract_between("market_name", spec.contest_start, spec.contest_end)
    return listed_markets(spark, data_dir).withColumn("cut", raw_contest)


def trimmed_contract_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract name before and after trimming whitespace."""
    trimmed = strip_whitespace("contract_name").alias("trimmed")
    return flatten_markets(spark, data_dir).select(
        *market.TICK_ORDER, "contract_name", trimmed
    )


def zero_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all contracts with null prices filled with 0."""
    return columns.fill_nulls(flatten_markets(spark, data_dir), 0.0, market.PRICES)


def opposite_no_prices(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add the opposing side's No price from the same snapshot to each priced contract."""
    prices = market_prices(spark, data_dir, spec=spec)
    keys = ["snapshot_id", "contest"]
    return joins.opposite_side_value(prices, keys, spec.sides, "buy_no", "opp_no")


def sorted_prices(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Sort priced contracts by the report key (contest and side), then by fetch time."""
    return sinks.sort_rows(
        market_prices(spark, data_dir, spec=spec), [*report.KEY, "fetched_at"]
    )


def bid_ask_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bid-ask spread of each contract's Yes and No shares."""
    price_pairs = {
        "yes_spread": ("buy_yes", "sell_yes"),
        "no_spread": ("buy_no", "sell_no"),
    }
    return columns.with_differences(flatten_markets(spark, data_dir), price_pairs)


# Polls and averages


def poll_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the result columns from the polls table."""
    return columns.select_columns(
        read_table(spark, data_dir, "polls"), _POLL_RESULT_COLUMNS
    )


def polls_without_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the free-text columns from the polls table."""
    return columns.drop_columns(
        read_table(spark, data_dir, "polls"), ["sponsors", "notes", "url"]
    )


def contest_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out national poll results, which have a null state."""
    return poll_shares(spark, data_dir).dropna(subset=["state"])


def admitted_polls(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Filter out poll results from excluded pollsters."""
    shares = poll_shares(spark, data_dir)
    return filters.filter_not_equal(shares, "pollster", spec.excluded_pollsters)


def main_side_polls(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Filter poll results to the two main sides."""
    return poll_shares(spark, data_dir).filter(F.col("answer").isin(*spec.sides))


def question_sizes(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return valid poll results with the count of valid rows per question."""
    valid_results = poll_shares(spark, data_dir).filter(polls.is_main_row(spec))
    return groups.group_count(valid_results, "question_id", "question_rows")


def head_to_head_polls(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return valid poll results for questions with more than one valid row."""
    return question_sizes(spark, data_dir, spec=spec).filter("question_rows > 1")


def highest_questions(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each candidate's result for the highest question ID, head-to-head or not."""
    return polls.latest_question_results(
        polls.poll_results(read_table(spark, data_dir, "polls"), spec)
    )


def publication_times(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the raw and parsed publication timestamp of each poll row."""
    published_at = parse_timestamp("created_at", spec.time_formats).alias(
        "published_at"
    )
    return read_table(spark, data_dir, "polls").select(
        "question_id", "created_at", published_at
    )


def newest_averages(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the latest published average per contest and main side, unrounded."""
    return polls.latest_averages(read_table(spark, data_dir, "poll_averages"), spec)


def rounded_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round all published averages to two decimal places."""
    rounded_columns = {
        name: round_half_even(nan_to_null(name)) for name in polls.AVERAGE_MEASURES
    }
    return read_table(spark, data_dir, "poll_averages").withColumns(rounded_columns)


# Forecast models


def latest_model_a_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    spec: ContestSpec = DEFAULT_SPEC,
    text_dates: bool = False,
) -> DataFrame:
    """Return model A's latest win probabilities per state and branch, by parsed or raw date."""
    runs = models.labeled_runs(read_table(spark, data_dir, "model_a_runs"), spec)
    latest = models.latest_runs(runs, text_dates)
    return latest.select(*models.RUN_KEY, "model_date", "winstate_inc", "winstate_chal")


def model_a_by_side(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Unpivot each model A run into one row per side."""
    runs = models.labeled_runs(read_table(spark, data_dir, "model_a_runs"), spec)
    return models.unpivot_run_sides(
        runs.withColumn("model_date", parse_date("modeldate"))
    )


def model_b_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model B's challenger win probabilities with standardized column names."""
    runs = read_table(spark, data_dir, "model_b_runs").select(
        "state", "date", "projected_win_prob"
    )
    return columns.rename_columns(runs, ["code", "modeldate", "win_prob"])


def challenger_chances(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return model B's win probabilities with ``side`` set to the challenger."""
    return model_b_chances(spark, data_dir).withColumn(
        "side", F.lit(spec.challenger.name)
    )


def model_b_by_contest(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return model B's win probabilities with the contest looked up by code."""
    codes = read_codes(spark, data_dir, spec).select("code", "contest")
    return joins.lookup_map(model_b_chances(spark, data_dir), "code", codes, "contest")


def model_b_by_side(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Expand model B's win probabilities into one row per side."""
    win_probs = model_b_chances(spark, data_dir)
    keys = ["code", "modeldate"]
    return reshape.expand_with_complement(
        win_probs, keys, nan_to_null("win_prob"), spec.sides, "win_prob"
    )


def stacked_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the runs of both models by column name, keeping all columns from each."""
    return reshape.union_by_name(
        read_tables(spark, data_dir, "model_a_runs", "model_b_runs")
    )


# Betting odds


def odds_labels(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the raw and normalized labels of each odds line."""
    lines = odds.label_lines(read_table(spark, data_dir, "odds_scrapes"), spec)
    return lines.select("scrape_id", "row_label", "state", "contest", "answer", "side")


def odds_without_empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all-null venue columns from the odds table."""
    scrapes = read_table(spark, data_dir, "odds_scrapes")
    return columns.drop_all_null_columns(scrapes, odds.venue_columns(scrapes))


def exchange_quotes(
    spark: SparkSession, data_dir: str, *, venues: str = "^exchange"
) -> DataFrame:
    """Return odds lines with only the venue columns that match the ``venues`` regex."""
    pattern = f"^(scrape_id|row_label|answer|state)$|{venues}"
    return columns.select_by_pattern(
        read_table(spark, data_dir, "odds_scrapes"), pattern
    )


def quote_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each quote into ``win`` and ``stake`` at the first slash."""
    win, stake = split_once("quote", "/")
    return _read_exploded_quotes(spark, data_dir).withColumns(
        {"win": win, "stake": stake}
    )


def quote_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each quote's ``win`` and ``stake`` to integers, using 0 for unparseable values."""
    split_quotes = quote_halves(spark, data_dir)
    return split_quotes.withColumns(
        {"win": coerce_int("win"), "stake": coerce_int("stake")}
    )


def quote_probabilities(
    spark: SparkSession, data_dir: str, *, coerce: bool = False
) -> DataFrame:
    """Return all quotes, including invalid ones, with their implied probability."""
    probability = implied_probability("quote", coerce)
    return _read_exploded_quotes(spark, data_dir).withColumn(
        "implied_prob", probability
    )


def blanked_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quotes, setting those without an implied probability to null."""
    quotes = quote_probabilities(spark, data_dir)
    return columns.mask_where(quotes, {"quote": F.isnull("implied_prob")})


def quote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each odds line's labels and non-null quote count, including invalid quotes."""
    scrapes = read_table(spark, data_dir, "odds_scrapes")
    counts = {"quotes": F.array_size(F.array_compact(odds.quote_array(scrapes)))}
    return columns.attach_columns(
        scrapes, ["scrape_id", "row_label", "state", "answer"], counts
    )


def unrounded_consensus(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the unrounded mean implied probability of each odds line."""
    lines = odds.odds_lines(read_table(spark, data_dir, "odds_scrapes"), spec)
    mean_prob = row_mean(
        F.transform("quotes", lambda quote: implied_probability(quote))
    )
    return lines.select("scrape_id", "row_label", mean_prob.alias("mean_prob"))


# Joins across sources


def latest_polls_and_models(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Left join the latest polls to model A's vote shares, with one row per matching branch."""
    poll_rows, runs = read_tables(spark, data_dir, "polls", "model_a_runs")
    vote_shares = models.two_sided_model(runs, spec).select(
        *report.KEY, "branch", "voteshare"
    )
    return joins.left_join(polls.latest_polls(poll_rows, spec), vote_shares, report.KEY)


def joined_views(
    spark: SparkSession, data_dir: str, *, spec: ContestSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the joined report rows before differences between sources are computed."""
    return report.joined_views(
        report.latest_views(read_feeds(spark, data_dir, spec), spec), spec
    )


def _prepare_landing_dir(spark: SparkSession, data_dir: str, feed: str) -> str:
    """Return a feed's landing directory, writing its downloads to scratch if none exists."""
    if is_folder(spark, f"{data_dir}/feed_files/{feed}"):
        return f"{data_dir}/feed_files/{feed}"
    folder = scratch_folder(spark)
    downloads = read_downloads(spark, data_dir).filter(F.col("feed") == feed)
    materialize(land_files(downloads, folder, [feed]))
    return f"{folder}/{feed}"


def _replace_path_with_file_name(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("substring_index(path, '/', -1) AS file", "* EXCEPT (path)")


def _read_exploded_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        odds.with_quotes(read_table(spark, data_dir, "odds_scrapes"))
        .selectExpr(
            "scrape_id", "row_label", "venues", "posexplode(quotes) AS (place, quote)"
        )
        .filter("quote IS NOT NULL")
        .selectExpr("scrape_id", "row_label", "venues[place] AS venue", "quote")
    )
