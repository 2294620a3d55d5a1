"""Row filters whose semantics differ from a plain SQL comparison."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_contains(
    df: DataFrame, col_name: str, patterns: Iterable[str], regex: bool = False
) -> DataFrame:
    """Keep rows where the column contains every pattern, matched literally or as a regex."""
    column = F.col(col_name)
    for pattern in patterns:
        df = df.filter(column.rlike(pattern) if regex else column.contains(pattern))
    return df


def is_none_of(col_name: str, values: Sequence[object]) -> Column:
    """Test whether a column's value is not in ``values``. Unlike ``NOT IN``, true for nulls."""
    column = F.col(col_name)
    return column.isNull() | ~column.isin(list(values))


def filter_not_equal(
    df: DataFrame, col_name: str, values: Sequence[object]
) -> DataFrame:
    """Drop rows where the column's value is in ``values``, keeping nulls."""
    return df.filter(is_none_of(col_name, values))
