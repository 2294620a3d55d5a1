"""Operators to union, flatten and unpivot DataFrames.

Rows are expanded with a generator expression instead of a union, so the input is scanned once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tossup.functions.names import ColumnOrName, as_column, typed_literal, quoted


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def flatten_nested(
    df: DataFrame, array_col: str, pos_col: str, fields: Mapping[str, str]
) -> DataFrame:
    """Explode an array of structs into one row per non-null element; call once per nesting level.

    ``pos_col`` is the zero-based index, counting null elements. ``fields`` maps output column
    names to struct fields.
    """
    other_cols = [quoted(name) for name in df.columns if name != array_col]
    field_exprs = [
        f"_entry.{quoted(field)} AS {quoted(name)}" for name, field in fields.items()
    ]
    return (
        df.selectExpr(
            *other_cols,
            f"posexplode({quoted(array_col)}) AS ({quoted(pos_col)}, _entry)",
        )
        .filter("_entry IS NOT NULL")
        .selectExpr(*other_cols, quoted(pos_col), *field_exprs)
    )


def unpivot_column_groups(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    groups: Mapping[str, Mapping[str, ColumnOrName]],
) -> DataFrame:
    """Unpivot each column group into its own row, with the group name in ``label_col``.

    Every group must map the same output names, in the same order, to its columns. Nulls are kept.
    """
    structs = [
        F.struct(
            F.lit(group).alias(label_col),
            *(as_column(value).alias(name) for name, value in columns.items()),
        )
        for group, columns in groups.items()
    ]
    return df.select(*keys, F.inline(F.array(*structs)))


def expand_with_complement(
    df: DataFrame,
    keys: Sequence[str],
    prob: ColumnOrName,
    sides: tuple[str, str],
    output_col: str,
) -> DataFrame:
    """Expand each row into two: ``prob`` for the first side and ``1 - prob`` for the second."""
    side, other_side = sides
    prob = as_column(prob)
    return unpivot_column_groups(
        df,
        keys,
        "side",
        {side: {output_col: prob}, other_side: {output_col: 1.0 - prob}},
    )


def create_parameter_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of fitted parameters without starting a Python worker."""
    values = typed_literal(rows, f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(values))
