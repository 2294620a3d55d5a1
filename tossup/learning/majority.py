"""Monte Carlo simulation of an electoral majority with correlated or independent contests.

Each contest has a standard normal latent variable, made of a shared swing and independent noise,
and is won if that value is below the normal quantile of its win probability. Electors won in each
draw are summed within blocks of contests, then across blocks in Spark. Each contest's RNG is seeded
from its name, so results are independent of row order and block assignment.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.functions.names import typed_literal
from tossup.sources.scratch import materialize_with

PERCENTILES = {"electors_low": 5, "electors_median": 50, "electors_high": 95}

_GROUP_KEYS = ("source", "day", "correlation")
_COUNTS_SCHEMA = (
    "source string, day date, correlation double, contests long, total_electors long"
)
_CONTESTS_PER_BLOCK = 2048
_CONTEST_BATCH_SIZE = 8


def simulate_win_probabilities(
    forecasts: DataFrame,
    correlations: Sequence[float],
    draws: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Estimate the majority probability and elector percentiles per source, day and correlation.

    ``forecasts`` has ``prob`` and ``electors`` per ``source``, ``day`` and ``contest``. With 20,000
    draws, the probability that a row's empirical CDF is off by 0.02 at any point is below one in a
    million, by the Dvoretzky-Kiefer-Wolfowitz inequality.
    """
    if not all(0 <= correlation <= 1 for correlation in correlations):
        raise ValueError("a correlation must lie between 0 and 1")
    forecasts, metrics = materialize_with(
        forecasts.selectExpr(
            "source", "day", "xxhash64(contest) AS lot", "electors", "prob"
        ),
        F.approx_count_distinct("lot").alias("contests"),
    )
    num_blocks = 1 + metrics["contests"] // _CONTESTS_PER_BLOCK
    block_keys = ["source", "correlation", "block"]
    parallelism = forecasts.sparkSession.sparkContext.defaultParallelism
    simulate_block = partial(_simulate_electors_won, draws, seed)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _summarize_draws(batches)

    percentile_schema = ", ".join(f"{name} long" for name in PERCENTILES)
    return (
        forecasts.withColumn(
            "correlation", F.explode(typed_literal(list(correlations), "array<double>"))
        )
        .withColumn("block", F.pmod("lot", F.lit(num_blocks)))
        # Repartition explicitly: Spark sizes tasks by input, which understates the simulation cost.
        .repartition(4 * max(num_blocks, parallelism), *block_keys)
        .groupBy(*block_keys)
        .applyInArrow(
            lambda block: simulate_block(block), f"{_COUNTS_SCHEMA}, won binary"
        )
        .groupBy(*_GROUP_KEYS)
        .applyInArrow(
            summarize, f"{_COUNTS_SCHEMA}, win_chance double, {percentile_schema}"
        )
    )


def _simulate_electors_won(draws: int, seed: int, block: pa.Table) -> pa.Table:
    """Return a block's daily contest and elector counts, with electors won per draw in ``won``."""
    days, day_idx = np.unique(block["day"].to_numpy(), return_inverse=True)
    contest_hashes, contest_idx = np.unique(
        block["lot"].to_numpy().view(np.uint64), return_inverse=True
    )
    electors, thresholds = np.zeros((2, len(days), len(contest_hashes)))
    electors[day_idx, contest_idx] = block["electors"].to_numpy()
    thresholds[day_idx, contest_idx] = [
        _normal_quantile(prob) for prob in block["prob"].to_pylist()
    ]
    thresholds = thresholds.astype(np.float32)

    def sample_normal(*key: int) -> np.ndarray:
        return np.random.default_rng([seed, *key]).standard_normal(draws, np.float32)

    correlation = block["correlation"][0].as_py()
    electors_won = np.zeros((len(days), draws))
    shared_swing = math.sqrt(correlation) * sample_normal(0)
    for start in range(0, len(contest_hashes), _CONTEST_BATCH_SIZE):
        batch = slice(start, start + _CONTEST_BATCH_SIZE)
        noise = np.stack(
            [
                sample_normal(1, contest_hash)
                for contest_hash in contest_hashes[batch].tolist()
            ]
        )
        samples = shared_swing + math.sqrt(1 - correlation) * noise
        for totals, weights, day_thresholds in zip(
            electors_won, electors[:, batch], thresholds[:, batch], strict=True
        ):
            totals += weights @ (samples < day_thresholds[:, None]).astype(np.float64)
    return pa.table(
        {
            "source": pa.repeat(block["source"][0], len(days)),
            "day": days,
            "correlation": pa.repeat(correlation, len(days)),
            "contests": np.bincount(day_idx),
            "total_electors": electors.sum(axis=1).astype(np.int64),
            "won": [totals.tobytes() for totals in electors_won],
        }
    )


def _normal_quantile(prob: float) -> float:
    return (
        NormalDist().inv_cdf(prob)
        if 0 < prob < 1
        else math.copysign(math.inf, prob - 0.5)
    )


def _summarize_draws(batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
    blocks = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    summary = next(blocks)
    electors_won = np.frombuffer(summary.pop("won")).copy()
    for block in blocks:
        electors_won += np.frombuffer(block["won"])
        summary |= {
            name: summary[name] + block[name] for name in ("contests", "total_electors")
        }
    summary["win_chance"] = np.mean(2 * electors_won > summary["total_electors"])
    for name, percentile in PERCENTILES.items():
        summary[name] = int(
            np.percentile(electors_won, percentile, method="inverted_cdf")
        )
    return pa.RecordBatch.from_pylist([summary])
