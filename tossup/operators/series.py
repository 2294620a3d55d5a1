"""Skew-resistant operators for time series that may be too large for a single task.

A window partitioned by the series key would send all rows of a hot key to one task. These
operators split time into short buckets and work in two passes instead. The first processes each
bucket independently. The second shuffles the boundary rows into one partition per series to
resolve cross-bucket dependencies, while all other rows stay partitioned by bucket. A window
partition therefore holds either one bucket or at most two rows per bucket, for any series length.

Timestamps must not be null. The bucket width never affects the result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tossup.functions.dates import interval, time_bucket_index
from tossup.operators.reshape import union_by_name

DEFAULT_BUCKET_WIDTH = timedelta(minutes=30)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Mapping[str, str],
    bucket_width: timedelta = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add lag columns given as ``{new name: column}``. Timestamps must be unique per series."""
    return _with_adjacent_values(
        _with_time_bucket(df, time_col, bucket_width), keys, F.asc(time_col), columns
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Mapping[str, str],
    bucket_width: timedelta = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add lead columns given as ``{new name: column}``. Timestamps must be unique per series."""
    return _with_adjacent_values(
        _with_time_bucket(df, time_col, bucket_width), keys, F.desc(time_col), columns
    )


def runs_of_equal_values(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    bucket_width: timedelta = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Run-length encode each series, collapsing consecutive rows with null-safe equal values.

    ``order_cols`` must start with the timestamp and be unique within a series. The output has the
    key and value columns, ``run_start`` and ``run_end`` (the first and last timestamps),
    ``run_rows`` and ``next_start`` (the start of the next run, or null).
    """
    time_col = order_cols[0]
    bucket_window = Window.partitionBy("_slice", *keys).orderBy(*order_cols)
    rows = _with_time_bucket(df, time_col, bucket_width).withColumns(
        {
            "_value": F.struct(*value_cols),
            "run_start": F.col(time_col),
            "run_end": F.col(time_col),
            "run_rows": F.lit(1),
            "next_start": F.lead(time_col).over(bucket_window),
        }
    )
    partial_runs = _merge_runs(
        rows, ["_slice", *keys], bucket_window, _equals_previous_value(bucket_window)
    )

    # A partial run with no next_start ends its bucket, so the next boundary run is adjacent to it.
    keyed = _with_boundary_partition_key(
        partial_runs, F.expr("_run = 1 OR next_start IS NULL")
    )
    boundary_window = Window.partitionBy(*keys, "_apart").orderBy("_slice", "_piece")
    linked = keyed.withColumnRenamed("_run", "_piece").withColumns(
        {
            "_continues": F.lag("next_start").over(boundary_window).isNull()
            & _equals_previous_value(boundary_window),
            "next_start": F.coalesce(
                "next_start", F.lead("run_start").over(boundary_window)
            ),
        }
    )
    runs = _merge_runs(linked, [*keys, "_apart"], boundary_window, F.col("_continues"))
    return runs.select(
        *keys, "_value.*", "run_start", "run_end", "run_rows", "next_start"
    )


def asof_join(
    probes: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    observed_time_col: str,
    tolerance: timedelta,
    bucket_width: timedelta = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Join each probe row to its series' latest observation at or before it, within ``tolerance``.

    Unmatched probes are kept with nulls. Observation timestamps must be unique per series.

    In a dense series, most probes match within their own bucket. The rest are matched against the
    last row of every bucket in the same and the previous span, where a span is a group of buckets
    wide enough to cover the tolerance.
    """
    match = F.struct(
        *(name for name in observations.columns if name not in keys)
    ).alias("_match")
    events = _union_events(
        probes.withColumn("_time", F.col(probe_time_col)),
        observations.select(*keys, F.col(observed_time_col).alias("_time"), match),
        bucket_width,
    )
    latest_match = F.last("_match", ignorenulls=True)
    bucket_window = Window.partitionBy("_slice", *keys).orderBy("_time", "_probe")
    bucket_matches = events.withColumns(
        {
            "_match": latest_match.over(_cumulative_window(bucket_window)),
            "_closes": F.lead("_slice").over(bucket_window).isNull(),
        }
    )

    span_index = F.floor(F.col("_slice") / max(ceil(tolerance / bucket_width), 1))
    replicated = bucket_matches.filter("_probe OR _closes").withColumn(
        "_later",
        F.explode(F.expr("if(_closes AND _match IS NOT NULL, array(0, 1), array(0))")),
    )
    keyed = _with_boundary_partition_key(
        replicated, F.expr("_closes OR _match IS NULL")
    )
    boundary_window = Window.partitionBy(
        *keys, "_apart", span_index + F.col("_later")
    ).orderBy("_time", "_probe")
    matched = keyed.withColumn(
        "_match", latest_match.over(_cumulative_window(boundary_window))
    )
    matched = matched.filter("_probe AND _later = 0")
    within_tolerance = F.col("_match")[observed_time_col] >= F.col(
        probe_time_col
    ) - interval(tolerance)
    result = matched.withColumn("_match", F.when(within_tolerance, F.col("_match")))
    return result.select(*probes.columns, "_match.*")


def cumulative_sums_before(
    probes: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    observed_time_col: str,
    bucket_width: timedelta = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add to each probe row the sums of the value columns over strictly earlier observations.

    Subtracting two cumulative sums gives the total over a time range without a range join. Each
    bucket is seeded with an offset row holding the sums of all earlier buckets.
    """
    value_cols = [
        name for name in observations.columns if name not in (*keys, observed_time_col)
    ]
    events = _union_events(
        probes.withColumn("_time", F.col(probe_time_col)),
        observations.withColumnRenamed(observed_time_col, "_time"),
        bucket_width,
    )
    preceding_window = Window.partitionBy(*keys).orderBy("_whole_slice")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    bucket_offsets = (
        events.groupBy(F.col("_slice").alias("_whole_slice"), *keys)
        .agg(
            F.max("_probe").alias("_is_probed"),
            *(F.sum(name).alias(name) for name in value_cols),
        )
        .withColumns({name: F.sum(name).over(preceding_window) for name in value_cols})
        .filter("_is_probed")
        .withColumnRenamed("_whole_slice", "_slice")
    )
    bucket_window = _cumulative_window(
        Window.partitionBy("_slice", *keys).orderBy("_time", F.desc("_probe"))
    )
    return (
        union_by_name([events, bucket_offsets])
        .withColumns(
            {name: F.zeroifnull(F.sum(name).over(bucket_window)) for name in value_cols}
        )
        .filter("_probe")
        .select(*probes.columns, *value_cols)
    )


def _union_events(
    probes: DataFrame, observations: DataFrame, bucket_width: timedelta
) -> DataFrame:
    """Tag and union probes and observations, then bucket them by their ``_time`` column."""
    tagged_dfs = [
        probes.withColumn("_probe", F.lit(True)),
        observations.withColumn("_probe", F.lit(False)),
    ]
    return _with_time_bucket(union_by_name(tagged_dfs), "_time", bucket_width)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _with_time_bucket(
    df: DataFrame, time_col: str, bucket_width: timedelta
) -> DataFrame:
    return df.withColumn("_slice", time_bucket_index(time_col, bucket_width))


def _with_boundary_partition_key(df: DataFrame, is_boundary: Column) -> DataFrame:
    """Add partition key ``_apart``: null to co-locate boundary rows, otherwise the bucket index."""
    return df.withColumn("_apart", F.when(~is_boundary, F.col("_slice")))


def _with_adjacent_values(
    bucketed: DataFrame,
    keys: Sequence[str],
    sort_order: Column,
    columns: Mapping[str, str],
) -> DataFrame:
    value = F.struct(*(F.col(source).alias(name) for name, source in columns.items()))
    bucket_window = Window.partitionBy("_slice", *keys).orderBy(sort_order)
    boundary_window = Window.partitionBy(*keys, "_apart").orderBy(sort_order)
    lagged = bucketed.withColumns(
        {
            "_near": F.lag(value).over(bucket_window),
            "_closes": F.lead("_slice").over(bucket_window).isNull(),
        }
    )
    return (
        _with_boundary_partition_key(lagged, F.expr("_near IS NULL OR _closes"))
        .withColumn("_near", F.coalesce("_near", F.lag(value).over(boundary_window)))
        .select(*bucketed.columns, "_near.*")
        .drop("_slice")
    )


def _equals_previous_value(window: WindowSpec) -> Column:
    return F.col("_value").eqNullSafe(F.lag("_value").over(window))


def _merge_runs(
    runs: DataFrame,
    partition_cols: Sequence[str],
    window: WindowSpec,
    is_continuation: Column,
) -> DataFrame:
    """Merge each run into the previous one where ``is_continuation``, without an extra shuffle."""
    return (
        runs.withColumn("_starts", ~is_continuation)
        .withColumn("_run", F.count_if("_starts").over(_cumulative_window(window)))
        .groupBy(*partition_cols, "_run", "_value")
        .agg(
            F.expr("min(run_start) AS run_start"),
            F.expr("max(run_end) AS run_end"),
            F.expr("sum(run_rows) AS run_rows"),
            F.expr(
                "if(count(next_start) = count(*), max(next_start), NULL) AS next_start"
            ),
        )
    )
