"""Mix sources to target weights by systematic sampling, using only built-in Spark functions.

A source's documents get consecutive intervals, each as long as the expected number of copies. The
intervals share one random offset, and a document is sampled once per integer in its interval.
Documents are sorted by size, so the sampled word count is within about one document of the target.

The prefix sum has three levels (size bands per source, slices per band, documents per slice), so a
source of any size, or a group of duplicates, is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tossup.llm.expressions import (
    WORD,
    count_matches,
    safe_divide,
    text_or_empty,
    row_struct,
)
from tossup.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFn = Callable[[DataFrame], DataFrame]

_BANDS_PER_DOUBLING = 8
# Decimal addition is exact, so results do not depend on summation order.
_DECIMAL_TYPE = "decimal(18, 12)"
# Wrapping the source in a struct makes the join key null-safe.
_SOURCE_KEY = "source_key"
_SLICE_COLUMNS = [_SOURCE_KEY, "band", "slice"]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> WeightFn:
    """Assign weights by source name. The key ``None`` matches the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(default_weight)))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> WeightFn:
    """Assign weights round-robin to sources in code point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        order = F.asc_nulls_last("source")
        partitioned = sources.repartitionByRange(order).withColumn(
            "range", F.spark_partition_id()
        )
        partitioned = materialize(partitioned)
        # Only the per-partition counts are shuffled to a single task.
        offsets = partitioned.groupBy("range").count()
        offsets = offsets.select(
            "range", _exclusive_prefix_sum("count", [], ["range"]).alias("earlier")
        )
        rank = F.col("earlier") + F.row_number().over(
            Window.partitionBy("range").orderBy(order)
        )
        weight = F.get(
            F.lit([float(w) for w in weights]), ((rank - 1) % len(weights)).cast("int")
        )
        return partitioned.join(offsets, "range").select(
            *sources.columns, weight.alias("weight")
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFn,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    slices_per_band: int = 256,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build a per-row sampling plan: ``row``, ``size``, ``source_size``, ``target``, ``copies``.

    Sizes are in words. A total of ``budget`` times the corpus size is allocated to sources by
    weight. Each target is capped at ``max_epochs`` times its source's size, and the excess is
    redistributed to the other sources. ``copies`` is ``target / source_size``, rounded up or down.
    The same ``seed`` gives the same mix regardless of input partitioning.

    ``row`` holds the input row as a struct, so extra columns cannot cause name collisions. If
    ``carry`` is given, it holds only those columns, and the others are not shuffled.

    Null is treated as a regular source. Null or empty text has size 0, and a source with no words
    is not sampled. Duplicate rows and rows with null IDs count as separate documents; ties in size
    are broken randomly. Long texts are counted and sampled in full, never truncated. Empty input
    returns no rows.
    """
    size = count_matches(text_or_empty(), WORD)
    random_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    row = F.struct(*carry).alias("row") if carry else row_struct(docs)
    sized_docs = docs.select(
        row,
        F.struct("source").alias(_SOURCE_KEY),
        size.alias("size"),
        random_key.alias("draw"),
    ).withColumns(
        {
            "band": F.floor(F.log2(F.col("size") + 1) * _BANDS_PER_DOUBLING),
            "slice": F.pmod("draw", F.lit(slices_per_band)),
        }
    )
    slices = sized_docs.groupBy(*_SLICE_COLUMNS).agg(
        F.count("*").alias("rows"), F.sum("size").alias("words")
    )
    slices = materialize(slices)
    sources = slices.groupBy(f"{_SOURCE_KEY}.source").agg(
        F.sum("words").alias("source_size")
    )
    targets = _compute_source_targets(
        materialize(weight_fn(sources)), budget, max_epochs
    )

    start = F.col("slice_start") + _exclusive_prefix_sum(
        "expected", _SLICE_COLUMNS, ["size", "draw"]
    )
    copies = (F.floor(start + F.col("expected")) - F.floor(start)).cast("long")
    joined = sized_docs.join(
        _compute_slice_offsets(slices, targets, seed), _SLICE_COLUMNS, "left"
    )
    return joined.select("row", "size", "source_size", "target", copies.alias("copies"))


def repeat_rows(plan: DataFrame) -> DataFrame:
    """Expand a `plan_mix` result by repeating each input row ``copies`` times."""
    repeated = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return plan.select("row", repeated).select("row.*")


def _compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate by water-filling: raise the words per unit weight until no new source is capped."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = next_scale


def _compute_slice_offsets(
    slices: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Compute each slice's start in its source's sampling range, including the random offset."""
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(2**30)) / 2**30
    rates = targets.select(
        F.struct("source").alias(_SOURCE_KEY),
        "source_size",
        "target",
        safe_divide(F.col("target"), F.col("source_size"))
        .cast(_DECIMAL_TYPE)
        .alias("expected"),
        offset.cast(_DECIMAL_TYPE).alias("offset"),
    )
    length = (F.col("rows").cast("decimal(14, 0)") * F.col("expected")).cast(
        "decimal(24, 12)"
    )
    bands = (
        slices.groupBy(_SOURCE_KEY, "band")
        .agg(F.sum("rows").alias("rows"))
        .join(rates, _SOURCE_KEY)
        .withColumn(
            "band_start",
            F.col("offset") + _exclusive_prefix_sum(length, [_SOURCE_KEY], ["band"]),
        )
        .drop("rows")
    )
    start = F.col("band_start") + _exclusive_prefix_sum(
        length, [_SOURCE_KEY, "band"], ["slice"]
    )
    return slices.join(bands, [_SOURCE_KEY, "band"]).select(
        *_SLICE_COLUMNS, "source_size", "target", "expected", start.alias("slice_start")
    )


def _exclusive_prefix_sum(
    value: Column | str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(window), F.lit(0))
