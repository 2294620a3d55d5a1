"""Convert scraped fractional odds to probabilities labeled by contest and side.

A *line* is one row of an odds page. Its ``quotes`` and ``venues`` are parallel arrays in column
order, so a single expression handles any number of venues.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tossup.functions.names import typed_literal, quoted
from tossup.functions.numbers import round_half_even, row_mean
from tossup.functions.odds import (
    break_even_probability,
    implied_probabilities,
    implied_probability,
    is_valid_quote,
)
from tossup.functions.text import replace_chain
from tossup.operators.columns import (
    attach_columns,
    columns_between,
    require_columns,
    with_costly_column,
)
from tossup.operators.filters import filter_not_equal
from tossup.operators.groups import latest_rows
from tossup.sources.schemas import TABLES
from tossup.spec import ContestSpec

LINE = ("scrape_id", "scraped_at", "row_label", "contest", "side")
PAGE = ("scrape_id", "scraped_at", "contest")

# Sort keys for scrapes and for lines within a contest and side. The highest value is the latest.
SCRAPE_ORDER = ("scraped_at", "scrape_id")
LINE_ORDER = (*SCRAPE_ORDER, "row_label")


def venue_columns(scrapes: DataFrame) -> list[str]:
    """Return the venue column names: all columns between ``answer`` and ``state``."""
    return columns_between(scrapes, "answer", "state", "the odds feed")


def quote_array(scrapes: DataFrame) -> Column:
    """Build a string array of each row's quotes in venue column order, preserving nulls."""
    quotes_sql = ", ".join(
        f"string({quoted(venue)})" for venue in venue_columns(scrapes)
    )
    return F.expr(f"CAST(array({quotes_sql}) AS array<string>)")


def with_quotes(scrapes: DataFrame) -> DataFrame:
    """Replace the venue columns with the parallel arrays ``venues`` and ``quotes``."""
    venues = venue_columns(scrapes)
    return attach_columns(
        scrapes,
        [name for name in scrapes.columns if name not in venues],
        {
            "venues": typed_literal(venues, "array<string>"),
            "quotes": quote_array(scrapes),
        },
    )


def drop_spacer_rows(lines: DataFrame, spec: ContestSpec) -> DataFrame:
    """Drop spacer rows that exist only for page layout."""
    return filter_not_equal(lines, "answer", spec.odds_spacer_labels)


def label_lines(lines: DataFrame, spec: ContestSpec) -> DataFrame:
    """Drop spacer rows and add normalized ``contest`` and ``side`` columns."""
    return drop_spacer_rows(lines, spec).withColumns(
        {
            "contest": replace_chain("state", spec.odds_contest_rules),
            "side": replace_chain("answer", spec.odds_side_rules),
        }
    )


def odds_lines(scrapes: DataFrame, spec: ContestSpec) -> DataFrame:
    """Convert an odds table with one column per venue to labeled lines."""
    require_columns(scrapes, TABLES["odds_scrapes"], "the odds feed")
    return label_lines(with_quotes(scrapes), spec).select(*LINE, "venues", "quotes")


def main_lines(lines: DataFrame, spec: ContestSpec) -> DataFrame:
    """Filter to lines with a non-null contest and one of the two main sides."""
    return lines.filter(F.isnotnull("contest") & F.col("side").isin(*spec.sides))


def quoted_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines with at least one valid quote."""
    return lines.filter(F.exists("quotes", is_valid_quote))


def latest_scrape(lines: DataFrame) -> DataFrame:
    """Return the rows from each contest's latest scrape, without shuffling older scrapes."""
    return latest_rows(lines, ["contest"], SCRAPE_ORDER, sieve=SCRAPE_ORDER)


def consensus(lines: DataFrame, coerce_quotes: bool = False) -> DataFrame:
    """Compute each line's mean implied probability across venues.

    Probabilities are rounded to two decimals both before and after averaging.
    """
    parsed = with_costly_column(
        lines, "probs", implied_probabilities("quotes", coerce_quotes)
    )
    return parsed.select(
        *LINE,
        F.array_size("probs").alias("venue_count"),
        round_half_even(row_mean("probs")).alias("odds_prob"),
    )


def venue_quotes(lines: DataFrame) -> DataFrame:
    """Explode lines to one row per valid venue quote, with its unrounded probability."""
    return (
        lines.selectExpr(*LINE, "venues", "posexplode(quotes) AS (place, quote)")
        .filter(is_valid_quote("quote"))
        .selectExpr(*LINE, "venues[place] AS venue", "quote")
        .withColumn("exact_prob", break_even_probability("quote"))
    )


def venue_probabilities(lines: DataFrame) -> DataFrame:
    """Extend `venue_quotes` with the implied probability rounded to two decimals."""
    return venue_quotes(lines).select(
        "scrape_id",
        "row_label",
        "venue",
        "scraped_at",
        "contest",
        "side",
        "quote",
        "exact_prob",
        round_half_even("exact_prob").alias("implied_prob"),
    )


def wide_probabilities(
    lines: DataFrame, venues: Sequence[str], selected_venues: Sequence[str]
) -> DataFrame:
    """Return lines with a ``<venue>_imp_prob`` column for each of ``selected_venues``."""
    parsed = lines.withColumn(
        "probs", F.transform("quotes", lambda q: implied_probability(q))
    )
    columns = {
        f"{venue}_imp_prob": F.expr(f"probs[{venues.index(venue)}]")
        for venue in selected_venues
    }
    return attach_columns(parsed, LINE, columns)
