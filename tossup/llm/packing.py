"""Pack document chunks into training sequences using first-fit decreasing bin packing.

Chunks are randomly assigned to groups of bounded size, and each group is packed independently.
Every group then has the corpus's length distribution, which first-fit needs to fill its bins, and
independent packing costs at most one partially filled sequence per group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.llm.expressions import row_struct
from tossup.llm.tokens import TOKEN_DTYPE
from tossup.sources.scratch import materialize_with

_SEQUENCES_PER_GROUP = 1 << 24


def pack(
    chunks: DataFrame, capacity: int, group_size: int = 8192, seed: int = 0
) -> DataFrame:
    """Pack ``chunks`` by their ``length`` column, adding ``sequence_id`` and ``offset``.

    Chunks in a sequence are contiguous from offset 0, with a total length of at most ``capacity``.
    Sequence IDs are unique but not consecutive. Each task holds one group of about ``group_size``
    rows at a time.

    Every row is assigned exactly once. Duplicate rows are assigned independently, so they neither
    skew one group nor cluster together, and ties in length are broken randomly. Other columns pass
    through and may be null, but an existing ``sequence_id`` or ``offset`` column is replaced.
    Raises ValueError if any length is null, negative or greater than ``capacity``.
    """
    chunks = chunks.drop("sequence_id", "offset")
    random_key = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    # Materialize the random keys so that retried tasks see the same groups.
    keyed_chunks, metrics = materialize_with(
        chunks.select(row_struct(chunks), "length", random_key.alias("draw")),
        F.count("*").alias("rows"),
        F.count_if(F.col("length").between(0, capacity)).alias("fitting"),
    )
    if metrics["fitting"] < metrics["rows"]:
        raise ValueError(f"every length must lie between 0 and {capacity}")

    def pack_group(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        ordered = group.sort_by([("length", "descending"), ("draw", "ascending")])
        bins, offsets = np.array(first_fit(ordered["length"].to_pylist(), capacity)).T
        sequence_ids = key[0].as_py() * _SEQUENCES_PER_GROUP + bins
        return pa.table(
            {"row": ordered["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    n_groups = max(1, math.ceil(metrics["rows"] / group_size))
    schema = (
        keyed_chunks.select("row")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    grouped = keyed_chunks.withColumn("group", F.pmod("draw", F.lit(n_groups))).groupBy(
        "group"
    )
    return grouped.applyInArrow(pack_group, schema).select(
        "row.*", "sequence_id", "offset"
    )


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each length, in order, to the first bin it fits and return (bin, offset) pairs.

    Bins are the leaves of a tournament tree whose nodes store the maximum remaining capacity in
    their subtree, so lookups and updates both take logarithmic time.
    """
    n_leaves = 1 << len(lengths).bit_length()
    remaining = [capacity] * (2 * n_leaves)
    assignments = []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node if remaining[2 * node] >= length else 2 * node + 1
        assignments.append((node - n_leaves, capacity - remaining[node]))
        remaining[node] -= length
        while node > 1:
            node //= 2
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
    return assignments


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Combine packed chunks into one row per sequence: ``sequence_id``, ``lengths`` and ``ids``.

    ``lengths`` lists the chunk lengths in order, for building an attention mask. ``ids`` is padded
    to ``capacity`` unless the token count is a power of two.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        chunks.alias("pieces"), F.sum("length").alias("used")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    n_bytes = (
        F.when(F.bit_count("used") == 1, F.col("used")).otherwise(capacity)
        * TOKEN_DTYPE.itemsize
    )
    padded = F.rpad(
        ids, n_bytes.cast("int"), F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    )
    return sequences.select(
        "sequence_id", F.col("pieces.length").alias("lengths"), padded.alias("ids")
    )
