"""Operators for selecting the latest rows per group and counting rows per group.

Spark plans a rank filter as a window group limit on both sides of the shuffle: each input partition
emits only its own top-ranked rows, so a hot key never has all its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tossup.functions.dates import parse_date
from tossup.functions.names import ColumnOrName
from tossup.operators.bloom import might_match
from tossup.operators.joins import left_join, aggregate_for_skew_join, semi_join


def latest_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate to the top row per group, sorting by ``order_by`` descending with nulls last.

    ``order_by`` must break every tie that matters, or the result depends on the partitioning.
    """
    return _filter_top_ranked(df, keys, order_by, F.row_number())


def latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    few_ties: bool = False,
    sieve: Sequence[str] = (),
) -> DataFrame:
    """Return all rows tied for the greatest ``order_by`` in their group, including duplicates.

    A window group limit keeps every tied row, so it is only used when ``few_ties`` is set.
    Otherwise the latest values are computed from just the key and ordering columns, then
    semi-joined back. For a long history, pass some of those columns as ``sieve`` to build a Bloom
    filter on them, which drops non-matching rows at the scan, before the join shuffles them.
    """
    if few_ties:
        return _filter_top_ranked(df, keys, order_by, F.rank())
    latest_df = latest_row(df.select(*keys, *order_by), keys, order_by)
    return semi_join(
        df.filter(might_match(latest_df.select(*sieve))) if sieve else df, latest_df
    )


def latest_by_date(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    tiebreakers: Sequence[ColumnOrName],
    output_col: str,
    parse_dates: bool = True,
) -> DataFrame:
    """Return the latest row per group by a date string, with the parsed date in ``output_col``.

    Unparseable dates rank lowest. If ``parse_dates`` is false, the raw strings are compared
    lexicographically, so ``9/9/2020`` ranks above ``11/2/2020``.
    """
    parsed_df = df.withColumn(output_col, parse_date(date_col))
    return latest_row(
        parsed_df, keys, [output_col if parse_dates else date_col, *tiebreakers]
    )


def first_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per group by ``order_by``, numbered from 1 in ``output_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def group_count(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add a column with the row count for each key, or 0 where the key is null."""
    counts_df = aggregate_for_skew_join(df, [key], F.count(key).alias(output_col))
    return left_join(df, counts_df, [key]).fillna(0, subset=[output_col])


def drop_lone_rows(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose non-null key occurs more than once.

    Uses an anti join on the keys that occur once. These are rare, which usually avoids a sort.
    """
    non_null_df = df.dropna(subset=[key])
    counts_df = aggregate_for_skew_join(non_null_df, [key], F.count(key).alias("_rows"))
    return non_null_df.join(counts_df.filter("_rows = 1"), key, "left_anti").select(
        *df.columns
    )


def _filter_top_ranked(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    rank_expr: Column,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return (
        df.withColumn("_rank", rank_expr.over(window)).filter("_rank = 1").drop("_rank")
    )
