"""Price regime detection using optimal partitioning (Jackson et al., 2005)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def detect_price_regimes(bars: DataFrame, penalty: float = 0.01) -> DataFrame:
    """Segment one side's daily bars, minimizing squared error plus ``penalty`` per segment.

    Each contest's bars are collected into one array, whose size is bounded by the number of days.
    """

    @F.arrow_udf("array<int>")
    def segment_starts(series: pa.Array) -> pa.Array:
        return _find_segment_starts(series, penalty)

    return (
        bars.groupBy("contest")
        .agg(F.expr("sort_array(collect_list(struct(day, close_price))) AS bar"))
        .withColumn("segment", segment_starts("bar.close_price"))
        .selectExpr("contest", "inline(arrays_zip(bar, segment))")
        .groupBy("contest", "segment")
        .agg(
            F.expr("min(bar.day) AS first_day"),
            F.expr("max(bar.day) AS last_day"),
            F.expr("int(count(*)) AS bars"),
            F.expr("avg(bar.close_price) AS mean_price"),
        )
        .drop("segment")
    )


def _find_segment_starts(series: pa.Array, penalty: float) -> pa.Array:
    """Return the segment start index for each value. Series of equal length are batched."""
    values = series.flatten().to_numpy()
    lengths = series.value_lengths().to_numpy()
    offsets = np.concatenate([[0], lengths.cumsum()])
    starts = np.empty(len(values), dtype=np.int32)
    for length in np.unique(lengths):
        indices = offsets[:-1][lengths == length, None] + np.arange(length)
        starts[indices] = _find_optimal_segmentations(values[indices], penalty)
    return pa.ListArray.from_arrays(offsets, starts)


def _find_optimal_segmentations(series: np.ndarray, penalty: float) -> np.ndarray:
    n_series, length = series.shape
    rows = np.arange(n_series)
    cumsums = np.pad(series.cumsum(axis=1), ((0, 0), (1, 0)))

    # The sum of squares is the same for every segmentation, so a segment costs -sum**2 / size.
    min_cost = np.zeros((n_series, length + 1))
    last_start = np.zeros((n_series, length + 1), dtype=np.int32)
    for end in range(1, length + 1):
        costs = min_cost[:, :end] - (
            cumsums[:, [end]] - cumsums[:, :end]
        ) ** 2 / np.arange(end, 0, -1)
        last_start[:, end] = costs.argmin(axis=1)
        min_cost[:, end] = costs.min(axis=1) + penalty

    starts = np.empty((n_series, length), dtype=np.int32)
    start = last_start[:, length]
    for i in reversed(range(length)):
        start = np.where(i < start, last_start[rows, start], start)
        starts[:, i] = start
    return starts
