"""Rank the suffixes of multiple sequences using prefix doubling on DataFrames.

Based on Manber and Myers (1993), with the discarding technique from Dementiev et al., "Better
External Memory Suffix Array Construction" (2008): a suffix is discarded as soon as its prefix is
unique, so each iteration only processes prefixes that still repeat.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tossup.operators.bloom import might_match
from tossup.operators.joins import aggregate_for_skew_join
from tossup.sources.scratch import materialize, materialize_with


def find_repeated_prefixes(
    symbols: DataFrame, threshold: int, across: bool = False
) -> DataFrame:
    """Rank each suffix by its first 1, 2, 4, ... symbols, until unique or past ``threshold``.

    ``symbols`` has columns ``sequence``, ``symbol`` and ``position``, where positions are globally
    unique and consecutive within a sequence. The result has ``sequence``, ``position``, ``level``
    and ``rank`` for every suffix whose first ``2 ** level`` symbols also occur elsewhere. Suffixes
    share a rank if and only if those symbols match. The rank is their minimum position, which
    avoids the cross-partition prefix sum that a sort-order rank would need.

    With ``across``, the prefix must occur in another sequence. Each rank then also tracks its
    minimum and maximum sequence, and its suffixes are discarded as soon as the two are equal.
    """
    repeated = materialize(_rank_repeated_prefixes(symbols, ["symbol"], across))
    # Most symbols are unique and have no rank, so a Bloom filter avoids shuffling them again.
    suffixes = symbols.filter(might_match(repeated.select("symbol")))
    prefix_cols = ["symbol"]
    levels = []
    while True:
        ranks = suffixes.join(repeated, prefix_cols).select(
            "sequence", "position", "rank"
        )
        is_last = 2 ** (len(levels) + 1) > threshold
        ranks = ranks if is_last else _pair_ranks(ranks, 2 ** len(levels))
        ranks, metrics = materialize_with(
            ranks, F.count(ranks.columns[-1]).alias("pairs")
        )
        levels.append(
            ranks.selectExpr("sequence", "position", "rank", f"{len(levels)} AS level")
        )
        if is_last or not metrics["pairs"]:
            return reduce(DataFrame.union, levels)
        suffixes = ranks.dropna().withColumnRenamed("rank", "own")
        prefix_cols = ["own", "ahead"]
        repeated = _rank_repeated_prefixes(suffixes, prefix_cols, across)


def _pair_ranks(ranks: DataFrame, offset: int) -> DataFrame:
    """Pair each suffix's ``rank`` with ``ahead``, the rank of the suffix ``offset`` symbols later.

    ``ahead`` is null if any suffix in that range was discarded, as the doubled prefix is unique.
    """
    window = Window.partitionBy("sequence").orderBy("position")
    is_contiguous = (
        F.lead("position", offset).over(window) == F.col("position") + offset
    )
    lead_rank = F.when(is_contiguous, F.lead("rank", offset).over(window))
    return ranks.select("sequence", "position", "rank", lead_rank.alias("ahead"))


def _rank_repeated_prefixes(
    suffixes: DataFrame, prefix_cols: list[str], across: bool
) -> DataFrame:
    """Return the repeated prefixes with their ``rank``."""
    is_repeated = F.min("sequence") < F.max("sequence") if across else F.count("*") > 1
    rank = F.min("position").alias("rank")
    groups = aggregate_for_skew_join(
        suffixes, prefix_cols, rank, is_repeated.alias("repeats")
    )
    return groups.filter("repeats").drop("repeats")
