"""Data quality diagnostics that profile the raw feeds and the effect of the cleaning rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.functions.dates import parse_date, parse_timestamp
from tossup.functions.names import typed_literal
from tossup.functions.odds import coerce_fraction, implied_probability, is_valid_quote
from tossup.operators.joins import left_join, aggregate_for_skew_join
from tossup.operators.reshape import union_by_name
from tossup.plans import odds, polls
from tossup.spec import ContestSpec

# The date column of each table.
DATE_COLUMNS = {
    "polls": "end_date",
    "poll_averages": "modeldate",
    "model_a_runs": "modeldate",
    "model_b_runs": "date",
}


def feed_dates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each distinct date string per field, with its parsed value and row count."""
    fields = [*DATE_COLUMNS.items(), ("polls", "created_at")]
    raw_dates = union_by_name(
        tables[table].selectExpr(
            f"'{table}.{column}' AS field", f"{column} AS raw_text"
        )
        for table, column in fields
    )
    parsed_timestamp = F.when(
        F.expr("field = 'polls.created_at'"), parse_timestamp("raw_text")
    )
    parsed = parsed_timestamp.otherwise(parse_date("raw_text").cast("timestamp_ntz"))
    return (
        raw_dates.dropna()
        .groupBy("field", "raw_text")
        .agg(F.expr("count(*) AS row_count"))
        .select("field", "raw_text", parsed.alias("parsed"), "row_count")
    )


def venue_usage(scrapes: DataFrame) -> DataFrame:
    """Count the non-null and valid quotes in each venue column."""
    venue_names = typed_literal(odds.venue_columns(scrapes), "array<string>")
    venues = scrapes.sparkSession.range(1).select(
        F.posexplode(venue_names).alias("place", "venue")
    )
    counts = (
        odds.with_quotes(scrapes)
        .selectExpr("posexplode(quotes) AS (place, quote)")
        .dropna()
        .groupBy("place")
        .agg(
            F.expr("count(*) AS cells"),
            F.count_if(is_valid_quote("quote")).alias("valid"),
        )
    )
    return left_join(venues, counts, ["place"]).selectExpr(
        "venue",
        "place + 1 AS venue_pos",
        "coalesce(cells, 0) AS quotes",
        "coalesce(valid, 0) AS valid_quotes",
        "cells IS NOT NULL AS kept",
    )


def coerced_quotes(scrapes: DataFrame) -> DataFrame:
    """Compare lenient and strict parsing for each distinct quote string."""
    numerator, denominator = coerce_fraction("quote")
    return (
        odds.with_quotes(scrapes)
        .selectExpr("explode(quotes) AS quote")
        .dropna()
        .groupBy("quote")
        .agg(F.expr("count(*) AS cells"))
        .withColumns(
            {
                "numerator": numerator,
                "denominator": denominator,
                "coerced_prob": implied_probability("quote", coerce=True),
                "strict_prob": implied_probability("quote"),
            }
        )
    )


def question_matchups(poll_rows: DataFrame, spec: ContestSpec) -> DataFrame:
    """List each question's candidates and audit the head-to-head filter.

    ``passes`` requires only multiple main-side rows, while ``both_sides`` checks that both main
    sides are present.
    """
    return (
        poll_rows.dropna(subset=["question_id"])
        .withColumn("is_main", polls.is_main_row(spec))
        .groupBy("question_id", "answer")
        .agg(F.expr("count(*) AS all_rows"), F.expr("count_if(is_main) AS main"))
        .groupBy("question_id")
        .agg(
            F.expr("sum(all_rows) AS row_count"),
            F.expr("array_join(sort_array(collect_list(answer)), '|') AS lineup"),
            F.expr("sum(main) AS main_rows"),
            F.expr("sum(main) > 1 AS passes"),
            F.expr("count_if(main > 0) = 2 AS both_sides"),
        )
    )


def stale_model_runs(runs: DataFrame) -> DataFrame:
    """Measure how far model A's lexicographic max date lags behind its chronological max."""
    return (
        runs.groupBy("state", "branch", parse_date("modeldate").alias("day"))
        .agg(F.expr("max(modeldate) AS text"))
        .groupBy("state", "branch")
        .agg(
            F.expr("max(text) AS text_pick"),
            F.expr("max_by(day, text) AS text_pick_date"),
            F.expr("max(day) AS latest_date"),
            F.expr("datediff(max(day), max_by(day, text)) AS days_stale"),
            F.expr("count(day) AS runs"),
        )
    )


def file_audit(manifest: DataFrame) -> DataFrame:
    """Report each download's ingestion status and the earlier file it duplicates, if any."""
    content_keys = ["digest", "feed"]
    first_ids = aggregate_for_skew_join(
        manifest, content_keys, F.expr("min(file_id) AS first_id")
    )
    return manifest.join(first_ids, content_keys).selectExpr(
        "file_id",
        "feed",
        "size_bytes",
        "nullif(first_id, file_id) AS copy_of",
        "reason IS NULL AS accepted",
        "rows_loaded",
        "records_rejected",
    )


def layout_drift(
    manifest: DataFrame, rows_by_feed: Mapping[str, DataFrame]
) -> DataFrame:
    """Report schema drift per feed and field: accepted files, first/last seen and value counts.

    Each DataFrame in ``rows_by_feed`` must have all its fields in ``extras``. A CSV file's fields
    come from its header, and a market file's are the union of its objects' fields.
    """
    accepted_files = manifest.filter("reason IS NULL")
    prefix_sql = "if(contract_pos IS NULL, 'market.', 'contract.')"
    market_fields = (
        rows_by_feed["market"]
        .selectExpr("file_id", "contract_pos", "inline(extras)")
        .groupBy("file_id", F.expr(f"{prefix_sql} || name AS field"))
        .agg(F.count("value").alias("filled"))
        .join(accepted_files, "file_id")
    )
    # Skip the first column of an odds file, which is a row label.
    header_sql = "slice(header, if(feed = 'odds', 2, 1), size(header))"
    fields_sql = f"explode(array_distinct(transform({header_sql}, name -> lower(name)))) AS field"
    field_presence = (
        union_by_name([market_fields, accepted_files.selectExpr("*", fields_sql)])
        .groupBy("feed", "field")
        .agg(
            F.expr("count(*) AS files"),
            F.expr("min(landed_at) AS first_seen"),
            F.expr("max(landed_at) AS last_seen"),
            F.expr("sum(filled) AS in_objects"),
        )
    )
    csv_cells = union_by_name(
        df.select(F.lit(feed).alias("feed"), F.inline("extras"))
        for feed, df in rows_by_feed.items()
        if feed != "market"
    )
    value_counts = csv_cells.groupBy("feed", F.col("name").alias("field")).agg(
        F.expr("count(*) AS in_records"), F.expr("count(DISTINCT value) AS different")
    )
    file_counts = accepted_files.groupBy("feed").agg(F.expr("count(*) AS used"))
    return left_join(
        field_presence.join(file_counts, "feed"), value_counts, ["feed", "field"]
    ).selectExpr(
        "feed",
        "field",
        "files",
        "used - files AS files_without",
        "first_seen",
        "last_seen",
        "coalesce(in_objects, in_records, 0) AS filled",
        "if(feed = 'market', NULL, coalesce(different, 0)) AS distinct_values",
    )


def delivery_totals(manifest: DataFrame) -> DataFrame:
    """Count the files received, loaded and rejected, and the rows loaded, per feed."""
    return manifest.groupBy("feed").agg(
        F.expr("count(*) AS files"),
        F.expr("count_if(is_loaded) AS deliveries"),
        F.expr("count(reason) AS rejected"),
        F.expr("sum(rows_loaded) AS rows_loaded"),
    )
