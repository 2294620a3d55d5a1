"""Exact quantiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    band_width: float,
    weight: str | None = None,
) -> DataFrame:
    """Return ``observations``, ``lower`` and ``upper`` for each group and ``percentile``.

    ``lower`` is the smallest value with at least that percentage of the group at or below it.
    ``upper`` is the next row's value if the percentile falls exactly between two rows, and equals
    ``lower`` otherwise; their mean at percentile 50 is the median. Null values are ignored, and
    null keys form their own group. ``weight`` names a column of positive integer frequency weights.

    Spark's built-in ``percentile`` holds all distinct values of a group in one task's memory.
    This function instead counts values in histogram bands of ``band_width`` and sorts only the
    bands that contain a target rank.
    """
    counts = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, F.col(value_col).alias("_value"))
        .agg(F.sum(weight or F.lit(1)).alias("_rows"))
        .select(
            F.struct(*keys).alias("_group"),
            F.floor(F.col("_value") / band_width).alias("_band"),
            "_value",
            "_rows",
        )
    )
    group_window = Window.partitionBy("_group")
    bands = (
        counts.groupBy("_group", "_band")
        .agg(F.expr("sum(_rows) AS _band_rows"))
        .withColumns(
            {
                "observations": F.sum("_band_rows").over(group_window),
                "_below": F.sum("_band_rows").over(group_window.orderBy("_band"))
                - F.col("_band_rows"),
            }
        )
    )
    target_bands = (
        bands.withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .selectExpr(
            "*",
            "greatest((observations * percentile + 99) DIV 100, 1) - _below AS _lower_rank",
            "least(observations * percentile DIV 100 + 1, observations) - _below AS _upper_rank",
        )
        .filter("_upper_rank >= 1 AND _lower_rank <= _band_rows")
    )
    band_window = Window.partitionBy("_group", "_band", "percentile").orderBy("_value")
    ranked = counts.join(target_bands, ["_group", "_band"]).withColumn(
        "_last_rank", F.sum("_rows").over(band_window)
    )
    bound_exprs = (
        f"max(_value) FILTER (WHERE _last_rank - _{bound}_rank BETWEEN 0 AND _rows - 1) AS {bound}"
        for bound in ("lower", "upper")
    )
    return (
        ranked.groupBy("_group", "percentile", "observations")
        .agg(*map(F.expr, bound_exprs))
        .select("_group.*", "percentile", "observations", "lower", "upper")
    )
