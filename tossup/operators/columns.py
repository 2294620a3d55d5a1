"""Operators for selecting, renaming and overwriting columns.

Spark silently ignores unknown columns when dropping or renaming. These operators raise instead, so
that schema drift in a source feed is detected.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tossup.functions.names import quoted
from tossup.functions.numbers import round_half_even


class MissingColumnError(ValueError):
    """Raised when a DataFrame is missing a required column."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the table"
) -> DataFrame:
    """Return ``df`` unchanged, or raise `MissingColumnError` listing the missing columns."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise MissingColumnError(
            f"{table_name} lacks the column(s): {', '.join(missing)}"
        )
    return df


def select_columns(
    df: DataFrame, columns: Sequence[str], table_name: str = "the table"
) -> DataFrame:
    """Select the named columns, in the order given."""
    return require_columns(df, columns, table_name).selectExpr(*map(quoted, columns))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the named columns."""
    return require_columns(df, columns).drop(*columns)


def rename_columns(
    df: DataFrame, names: Mapping[str, str] | Sequence[str]
) -> DataFrame:
    """Rename columns using an old-to-new mapping, or rename all columns by position."""
    if isinstance(names, Mapping):
        return require_columns(df, names).withColumnsRenamed(dict(names))
    return df.toDF(*names)


def select_by_pattern(
    df: DataFrame, pattern: str = "", exclude: Sequence[str] = ()
) -> DataFrame:
    """Select the columns whose name contains a regex match, except those in ``exclude``."""
    columns = [
        name for name in df.columns if re.search(pattern, name) and name not in exclude
    ]
    return select_columns(df, columns)


def columns_between(
    df: DataFrame, start_col: str, end_col: str, table_name: str = "the table"
) -> list[str]:
    """Return the column names between ``start_col`` and ``end_col``, excluding both."""
    names = [
        name.lower()
        for name in require_columns(df, (start_col, end_col), table_name).columns
    ]
    return df.columns[names.index(start_col.lower()) + 1 : names.index(end_col.lower())]


def drop_all_null_columns(
    df: DataFrame, subset: Sequence[str] | None = None
) -> DataFrame:
    """Drop all-null columns. Triggers one count job, as the output schema depends on the data."""
    columns = df.columns if subset is None else list(subset)
    if not columns:
        return df
    counts = df.selectExpr(*(f"count({quoted(name)})" for name in columns)).first()
    return df.drop(
        *(name for name, count in zip(columns, counts, strict=True) if count == 0)
    )


def attach_columns(
    df: DataFrame, keys: Sequence[str], derived: Mapping[str, Column]
) -> DataFrame:
    """Select only the key columns and the given derived columns."""
    return df.select(
        *map(quoted, keys), *(expr.alias(name) for name, expr in derived.items())
    )


def with_costly_column(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    Predicate pushdown copies a derived column's expression into the filter, so it is evaluated
    twice. Spark can't push the filter through a generator, even one that yields a single row.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def fill_nulls(df: DataFrame, value: float | str, columns: Sequence[str]) -> DataFrame:
    """Replace nulls, and NaN in numeric columns, with a constant."""
    return require_columns(df, columns).fillna(
        value, subset=[quoted(name) for name in columns]
    )


def mask_where(
    df: DataFrame, conditions: Mapping[str, Column], value: object = None
) -> DataFrame:
    """Overwrite each named column with ``value`` in the rows where its condition is true."""
    masked = {
        name: F.when(condition, value).otherwise(F.col(quoted(name)))
        for name, condition in conditions.items()
    }
    return require_columns(df, conditions).withColumns(masked)


def with_differences(df: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add a ``left - right`` column for each named column pair, rounded to two decimal places."""
    return df.withColumns(
        {
            name: round_half_even(F.col(left) - F.col(right))
            for name, (left, right) in pairs.items()
        }
    )
