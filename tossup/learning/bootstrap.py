"""Bootstrap confidence intervals for Brier scores, resampling by contest.

Sampling ``n`` contests with replacement is split into two stages that preserve the distribution
exactly: allocate draws to blocks of contests, then sample contests within each block. Every block
recomputes the first stage from a shared seed and runs the second independently, so the contests
are shuffled once regardless of the number of resamples.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.functions.names import typed_literal
from tossup.plans.daily import SOURCES
from tossup.plans.scoring import brier_score
from tossup.sources.scratch import materialize_with

_MAX_BLOCKS = 8_192


def brier_intervals(
    cases: DataFrame, num_resamples: int = 2_000, seed: int = 0, block_rows: int = 4_000
) -> DataFrame:
    """Compute each source's mean per-contest Brier score and 95% CI on `scoring.complete_cases`."""
    losses, metrics = materialize_with(
        cases.groupBy("contest").agg(
            *(brier_score(f"{s}_prob").alias(s) for s in SOURCES)
        ),
        F.expr("count(*) AS contests"),
        *(F.avg(source).alias(source) for source in SOURCES),
    )
    num_contests = metrics["contests"]
    num_blocks = min(max(ceil(num_contests / block_rows), 1), _MAX_BLOCKS)
    by_block = losses.withColumn(
        "block", F.pmod(F.xxhash64("contest"), num_blocks)
    ).groupBy("block")
    block_sizes = dict(sorted(by_block.count().collect()))

    partial_sums = by_block.applyInArrow(
        lambda block: _resample_block(block, block_sizes, num_resamples, seed),
        ", ".join(["resample bigint", *(f"{source} double" for source in SOURCES)]),
    )
    scores = typed_literal(
        {source: metrics[source] for source in SOURCES}, "map<string, double>"
    )
    return (
        partial_sums.unpivot("resample", list(SOURCES), "source", "loss")
        .groupBy("source", "resample")
        .agg(F.expr(f"sum(loss) / {num_contests} AS mean"))
        .groupBy("source")
        .agg(
            F.lit(num_contests).cast("bigint").alias("contests"),
            F.try_element_at(scores, "source").alias("brier_score"),
            F.expr("percentile_disc(0.025) WITHIN GROUP (ORDER BY mean) AS ci_low"),
            F.expr("percentile_disc(0.975) WITHIN GROUP (ORDER BY mean) AS ci_high"),
        )
    )


def _resample_block(
    block: pa.Table, block_sizes: dict[int, int], num_resamples: int, seed: int
) -> pa.Table:
    """Compute one block's contribution to the total loss of each resample."""
    block_id = block["block"][0].as_py()
    sorted_block = block.sort_by("contest")
    losses = np.column_stack([sorted_block[source].to_numpy() for source in SOURCES])

    sizes = np.array(list(block_sizes.values()))
    shared_rng = np.random.default_rng(seed)
    draws_per_block = shared_rng.multinomial(
        sizes.sum(), sizes / sizes.sum(), num_resamples
    )
    block_rng = np.random.default_rng([seed, block_id + 1])
    totals = np.array(
        [
            np.bincount(
                block_rng.integers(len(losses), size=draws), minlength=len(losses)
            )
            @ losses
            for draws in draws_per_block[:, list(block_sizes).index(block_id)]
        ]
    )
    return pa.table(
        {
            "resample": np.arange(num_resamples),
            **dict(zip(SOURCES, totals.T, strict=True)),
        }
    )
