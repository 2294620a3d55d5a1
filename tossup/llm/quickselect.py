"""Top-k selection on a large DataFrame without a global sort.

Uses multi-pivot quickselect: each pass samples random pivots from the remaining candidate keys,
computes exact counts of the keys below, equal to and above each pivot, and continues with the
bucket that contains the k-th key. Only pivots and counts are collected to the driver.
"""

from __future__ import annotations

from itertools import accumulate, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tossup.functions.names import typed_literal
from tossup.sources.scratch import materialize

# monotonically_increasing_id() starts the row IDs of partition p at p << 33.
_ROW_BITS = 33


def kth_key(
    df: DataFrame, n_rows: int, k: int, n_pivots: int = 128, seed: int = 0
) -> Column:
    """Return the ``k``-th smallest ``key`` (1-based) among ``n_rows`` rows, as a literal.

    ``key`` is a struct of non-null integers and booleans, and may have duplicates. Each pass
    reduces the candidate keys by a factor of about ``n_pivots / 2``. The seed affects the number of
    passes, never the result.
    """
    if not 1 <= k <= n_rows:
        raise ValueError(f"a table of {n_rows} rows has no key number {k}")
    keys_df, key = df.select("key"), F.col("key")
    key_type = keys_df.schema["key"].dataType.simpleString()
    for sample_seed in count(seed):
        sampled_rows = keys_df.sample(
            min(n_pivots / n_rows, 1.0), sample_seed
        ).collect()
        pivots = [pivot.asDict() for pivot in sorted({row.key for row in sampled_rows})]
        counts = _count_keys_by_pivot(
            keys_df, typed_literal(pivots, f"array<{key_type}>"), len(pivots)
        )
        if sum(counts) != n_rows:
            raise ValueError(f"expected {n_rows} keys but found {sum(counts)}")

        bucket, cumulative_count = next(
            item for item in enumerate(accumulate(counts)) if item[1] >= k
        )
        pivot_index, is_pivot = divmod(bucket, 2)
        if is_pivot:
            return typed_literal(pivots[pivot_index], key_type)
        n_rows, k = counts[bucket], k - (cumulative_count - counts[bucket])
        if pivot_index > 0:
            keys_df = keys_df.filter(
                key > typed_literal(pivots[pivot_index - 1], key_type)
            )
        if pivot_index < len(pivots):
            keys_df = keys_df.filter(key < typed_literal(pivots[pivot_index], key_type))
        keys_df = materialize(keys_df.hint("rebalance"))


def with_rank(df: DataFrame) -> DataFrame:
    """Add a consecutive, 1-based ``rank`` column ordered by ``key``, which must be unique.

    Range partitions are sorted and numbered in parallel, then offset by the row counts of the
    preceding partitions. Only one count per partition is collected.
    """
    indexed_df = materialize(
        df.orderBy("key").withColumn("rank", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("rank", _ROW_BITS)
    row_index = F.col("rank") % (1 << _ROW_BITS)
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    return indexed_df.withColumn(
        "rank", typed_literal([*offsets], "array<long>")[partition_id] + row_index + 1
    )


def _count_keys_by_pivot(
    keys_df: DataFrame, pivots: Column, n_pivots: int
) -> list[int]:
    """Count keys per bucket: below the first pivot, equal to it, between it and the next, etc."""
    key = F.col("key")

    def bisect_step(n_below: Column, step: Column) -> Column:
        return F.when(
            F.get(pivots, n_below + step - 1) < key, n_below + step
        ).otherwise(n_below)

    def to_bucket(n_below: Column) -> Column:
        return 2 * n_below + F.get(pivots, n_below).eqNullSafe(key).cast("int")

    steps = typed_literal(
        [1 << bit for bit in range(n_pivots.bit_length())][::-1], "array<int>"
    )
    bucket = F.aggregate(steps, F.lit(0), bisect_step, to_bucket).alias("slot")
    counts = dict(keys_df.select(bucket).groupBy("slot").count().collect())
    return [counts.get(i, 0) for i in range(2 * n_pivots + 1)]
