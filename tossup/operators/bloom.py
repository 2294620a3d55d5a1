"""Bloom filter that prefilters a large table by a smaller table's keys before a shuffle join.

Spark only injects a runtime Bloom filter when the keys come from a simple filtered scan, not when
they are produced by a ranking or a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tossup.functions.names import quoted

_WORD_BITS = 64
_WORDS_PER_BLOCK = 1024
_BITS_PER_MASK = 5


def might_match(
    keys_df: DataFrame, bits_per_key: int = 16, max_bytes: int = 32 << 20
) -> Column:
    """Return a predicate for membership in ``keys_df``, with a false positive rate of about 0.5%.

    Rows are compared null-safely on the columns of ``keys_df``, which must have the same types on
    both sides. This is a Bloom filter in which all bits of a key share one word. It is built as
    part of the query that uses it, and sized from the key count at run time.

    Every task gets a copy, so its size is capped at ``max_bytes``. Beyond that capacity, the false
    positive rate rises. There are no false negatives, so a downstream join stays exact. The
    predicate references its columns several times, so add expensive ones with `with_costly_column`.
    """
    key_hash = F.xxhash64(*map(quoted, keys_df.columns))
    max_blocks = max(8 * max_bytes // (_WORD_BITS * _WORDS_PER_BLOCK), 1)
    required_blocks = (
        F.floor(F.count("*") * bits_per_key / (_WORD_BITS * _WORDS_PER_BLOCK)) + 1
    )
    n_blocks = keys_df.agg(F.least(required_blocks, F.lit(max_blocks))).scalar()

    def explode_range(df: DataFrame, output_col: str, count: Column) -> DataFrame:
        return df.withColumn(output_col, F.explode(F.sequence(F.lit(0), count - 1)))

    slots_df = explode_range(
        keys_df.sparkSession.range(1, numPartitions=1), "block", n_blocks
    )
    slots_df = explode_range(slots_df, "word", F.lit(_WORDS_PER_BLOCK))
    zeros_df = slots_df.selectExpr(
        f"block * {_WORDS_PER_BLOCK} + word AS word", "0L AS bits"
    )
    masks_df = keys_df.select(
        _word_index(key_hash, n_blocks * _WORDS_PER_BLOCK), _bit_mask(key_hash)
    )
    bitset = (
        zeros_df.union(masks_df)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(F.expr(f"word DIV {_WORDS_PER_BLOCK} AS block"))
        .agg(F.expr("sort_array(collect_list(struct(word, bits))).bits AS words"))
        .agg(F.expr("flatten(sort_array(collect_list(struct(block, words))).words)"))
        .scalar()
    )
    return (
        F.bitwise_not(bitset[_word_index(key_hash, F.size(bitset))]).bitwiseAND(
            _bit_mask(key_hash)
        )
        == 0
    )


def _word_index(key_hash: Column, n_words: Column) -> Column:
    return F.shiftrightunsigned(key_hash, 32) % n_words


def _bit_mask(key_hash: Column) -> Column:
    """Build a key's bit mask, using 6-bit groups from the hash's low bits as bit positions."""
    shifts = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_MASK)
    )
    one = F.lit(1).cast("long")
    bits = (F.call_function("shiftleft", one, shift) for shift in shifts)
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
