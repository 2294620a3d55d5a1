"""Joins and lookups.

No join uses a broadcast hint: every table here grows with the number of contests, so adaptive query
execution chooses the join strategy from runtime statistics and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tossup.functions.names import quoted


def left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Left outer equi-join; duplicate keys on the right fan out the matching left rows.

    Nulls match each other only in the ``null_safe`` keys. Non-key columns present on both sides
    get the suffix ``_x`` on the left and ``_y`` on the right.
    """
    overlapping_cols = (set(left.columns) & set(right.columns)) - set(keys)
    if overlapping_cols:
        left = left.withColumnsRenamed({name: f"{name}_x" for name in overlapping_cols})
        right = right.withColumnsRenamed(
            {name: f"{name}_y" for name in overlapping_cols}
        )
    return _join(left, right, keys, null_safe, "left")


def multi_source_join(
    base_df: DataFrame,
    sources: Iterable[DataFrame],
    keys: Sequence[str],
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Left-join each source onto ``base_df``.

    Every join gets its own shuffle, so that Spark can split a key that is skewed in one source.
    """
    for source_df in sources:
        joined_df = left_join(base_df, source_df, keys, null_safe)
        base_df = _reset_partitioning(joined_df, keys).select(
            *map(quoted, joined_df.columns)
        )
    return base_df


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that have a null-safe match in ``keys_df`` on all of its columns."""
    return _join(df, keys_df, keys_df.columns, keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no null-safe match in ``keys_df``; the complement of `semi_join`."""
    return _join(df, keys_df, keys_df.columns, keys_df.columns, "left_anti")


def lookup_map(
    df: DataFrame,
    input_col: str,
    mapping: Mapping[str, str] | DataFrame,
    output_col: str,
    keep_unmapped: bool = False,
) -> DataFrame:
    """Add ``output_col`` by looking up ``input_col`` in ``mapping`` with an exact match.

    ``mapping`` is a dictionary, or a two-column DataFrame with unique keys in its first column.
    Unmapped values become null, or pass through unchanged with ``keep_unmapped``.
    """
    if isinstance(mapping, DataFrame):
        df = _join(df, mapping.toDF(input_col, "_mapped"), [input_col], (), "left")
    elif mapping:
        map_expr = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
        df = df.withColumn("_mapped", F.try_element_at(map_expr, input_col))
    else:
        df = df.withColumn("_mapped", F.lit(None).cast("string"))
    result = F.coalesce("_mapped", input_col) if keep_unmapped else F.col("_mapped")
    return df.withColumn(output_col, result).drop("_mapped")


def opposite_side_value(
    df: DataFrame,
    keys: Sequence[str],
    sides: tuple[str, str],
    value_col: str,
    output_col: str,
    side: str = "side",
) -> DataFrame:
    """Add ``output_col`` with the opposite side's maximum ``value_col`` for the same keys.

    ``side`` names the column that identifies each row's side. The result is null if that side is
    not in ``sides``, or if the group has no rows for the opposite side.
    """
    window = Window.partitionBy(*keys)
    is_first, is_second = (F.col(quoted(side)) == name for name in sides)
    first_max, second_max = (
        F.max(F.when(is_side, F.col(value_col))).over(window)
        for is_side in (is_first, is_second)
    )
    return df.withColumn(
        output_col, F.when(is_first, second_max).when(is_second, first_max)
    )


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by key, for joining back to a DataFrame that may have skewed keys.

    Spark only splits a skewed join when both sides come directly from a shuffle, and it would skip
    that shuffle for an aggregate known to be partitioned by the join key.
    """
    return _reset_partitioning(df.groupBy(*keys).agg(*aggregates), keys)


def join_on_skewed_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join rows that will then be grouped by the join key plus other columns.

    Spark would otherwise reuse the join's partitioning for that grouping, and so would neither
    split a hot key in the join nor redistribute it afterwards.
    """
    return _reset_partitioning(left.join(right, list(keys)), keys)


def _reset_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hide the existing partitioning from the planner.

    The keys are passed through a generator, so the planner treats them as new columns.
    """
    inline_keys = f"inline(array(struct({', '.join(map(quoted, keys))})))"
    return df.selectExpr(
        inline_keys, *(quoted(name) for name in df.columns if name not in keys)
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    null_safe: Sequence[str],
    how: str,
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} {'<=>' if key in null_safe else '='} {quoted(right_key)}"
        for key, right_key in right_keys.items()
    )
    joined_df = left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how)
    return joined_df.drop(*right_keys.values())
