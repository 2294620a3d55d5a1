"""Exact top-k inner product search, pruned using segment means and standard deviations.

If two vectors are split into the same segments of ``l`` components, their squared distance is at
least the sum over segments of ``l * ((mean_q - mean_x)^2 + (std_q - std_x)^2)`` (Hwang, Han and
Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding", 2012). Since the inner
product is ``(|q|^2 + |x|^2 - distance^2) / 2``, this also gives an upper bound on the score.
Candidates are pruned with progressively shorter segments, and only those that remain are scored
exactly.

Queries and candidates are both hash-partitioned into blocks of bounded size, and a task searches
one candidate block for one query block. The first candidate block is searched before the others,
and each query's k-th score in it is the initial pruning threshold for the remaining blocks.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tossup.sources.scratch import materialize, materialize_with

_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["number", "query_id", "vec_id", "score"], "int64")
)
_COARSEST_SEGMENTS = 4
# With shorter segments, computing a bound would cost as much as the exact score.
_MIN_SEGMENT_LENGTH = 4
_QUERIES_PER_BATCH = 64
_PAIRS_PER_BATCH = 2048
_MAX_TASKS = 1 << 16
# Bounds are relaxed by this fraction of the squared norms, well above floating-point error.
_TOLERANCE = 1e-9


def quantize(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(scaled, lambda x: F.floor(x)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = 8192,
    candidate_block: int = 16384,
    work: Accumulator | None = None,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to
    the smaller id, and candidates with the query's own id are excluded. Rows with a null id, vector
    or vector component are dropped. Shorter vectors are zero-padded, so an empty vector scores 0.
    Duplicate queries each get their own results, and duplicate candidates are ranked separately.
    Scores are clamped to the int64 range. If either input is empty, so is the result.

    The block sizes do not affect the result. ``work`` is an accumulator of Counters that records
    the number of pairs evaluated at each pruning level and in exact scoring, keyed by the number
    of multiplications per pair.
    """
    queries, n_query_blocks = _assign_blocks(queries, query_block)
    candidates, n_candidate_blocks = _assign_blocks(candidates, candidate_block)

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        pair_counts: Counter[int] = Counter()
        results = _search_block(query_table, candidate_table, k, pair_counts)
        if work is not None:
            work.add(pair_counts)
        return results

    def search(query_df: DataFrame, first: int, last: int) -> DataFrame:
        n_tiles = n_query_blocks * (last - first + 1)
        keys = ["query_block", "candidate_block"]
        query_tiles = query_df.selectExpr(
            "*",
            "block AS query_block",
            f"explode(sequence({first}, {last})) AS candidate_block",
        )
        candidate_tiles = candidates.filter(
            F.col("block").between(first, last)
        ).selectExpr(
            "*",
            f"explode(sequence(0, {n_query_blocks - 1})) query_block",
            "block AS candidate_block",
        )
        # Spark would size tasks by their input, which is tiny compared with the pairs it generates.
        n_tasks = min(n_tiles, _MAX_TASKS)
        query_tiles, candidate_tiles = (
            df.repartition(n_tasks, *keys).groupBy(keys)
            for df in (query_tiles, candidate_tiles)
        )
        schema = "number long, query_id long, vec_id long, score long"
        return query_tiles.cogroup(candidate_tiles).applyInArrow(search_tile, schema)

    results = materialize(
        search(queries.withColumn("to_beat", F.lit(None).cast("long")), 0, 0)
    )
    if n_candidate_blocks > 1:
        kth_score = F.expr(f"if(count(*) >= {k}, min(score), NULL) AS to_beat")
        seeded_queries = queries.join(
            results.groupBy("number").agg(kth_score), "number", "left"
        )
        results = results.union(search(seeded_queries, 1, n_candidate_blocks - 1))
    rank = F.row_number().over(
        Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_blocks(df: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    """Return valid rows with a materialized id (``number``) and ``block``, and the block count."""
    valid_df = df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    indexed_df, metrics = materialize_with(
        valid_df.select(
            F.col("vec_id").cast("long"),
            F.col("vector").cast("array<long>"),
            F.monotonically_increasing_id().alias("number"),
        ),
        F.count("*").alias("rows"),
    )
    n_blocks = max(1, math.ceil(metrics["rows"] / block_size))
    block = F.pmod(F.xxhash64("number"), F.lit(n_blocks)).cast("int")
    return indexed_df.withColumn("block", block), n_blocks


class VectorSummaries:
    """Vectors with their squared norms and segment statistics at each level, coarse to fine.

    Statistics are scaled to have the same norm as their vector. The distance between two vectors'
    statistics is then a lower bound on the true distance, and the inner product of the statistics
    is an upper bound on the score.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        values = vectors.astype(np.float64)
        self.squares = (values**2).sum(axis=1)
        self.levels = []
        segment_length = max(
            _MIN_SEGMENT_LENGTH, math.ceil(vectors.shape[1] / _COARSEST_SEGMENTS)
        )
        while segment_length >= _MIN_SEGMENT_LENGTH:
            padded = np.pad(values, [(0, 0), (0, -vectors.shape[1] % segment_length)])
            segments = padded.reshape(len(values), -1, segment_length)
            statistics = np.hstack([segments.mean(axis=2), segments.std(axis=2)])
            self.levels.append(statistics * math.sqrt(segment_length))
            segment_length //= 2


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, work: Counter
) -> pa.Table:
    if not (len(queries) and len(candidates)):
        return _RESULT_SCHEMA.empty_table()
    dim = max(
        1,
        *(
            pc.max(pc.list_value_length(t["vector"])).as_py()
            for t in (queries, candidates)
        ),
    )
    candidate_stats = VectorSummaries(_to_matrix(candidates["vector"], dim))
    candidate_ids = candidates["vec_id"].to_numpy()
    results = []
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        batch = queries.slice(start, _QUERIES_PER_BATCH)
        query_idx, vec_ids, scores = _search_top_k(
            batch, candidate_stats, candidate_ids, k, work
        )
        query_keys = batch.select(["number", "vec_id"]).take(query_idx)
        results.append(pa.table([*query_keys.columns, vec_ids, scores], _RESULT_SCHEMA))
    return pa.concat_tables(results)


def _search_top_k(
    queries: pa.Table,
    candidate_stats: VectorSummaries,
    candidate_ids: np.ndarray,
    k: int,
    work: Counter,
) -> np.ndarray:
    """Return the top ``k`` matches per query as three arrays: query index, candidate id and score.

    Each query scans the candidates in order of their coarsest distance bound. Batches start small
    to establish a tight score threshold early. Only pairs whose upper bound reaches the threshold
    advance to the next level.
    """
    query_stats = VectorSummaries(
        _to_matrix(queries["vector"], candidate_stats.vectors.shape[1])
    )
    query_ids = queries["vec_id"].to_numpy()
    thresholds = np.nan_to_num(
        queries["to_beat"].to_numpy().astype(np.float64), nan=-np.inf
    )
    tolerance = _TOLERANCE * (query_stats.squares + candidate_stats.squares.max())
    levels = [
        _InnerProducts(*pair, work)
        for pair in zip(query_stats.levels, candidate_stats.levels, strict=True)
    ]
    coarse_bounds = levels.pop(0).of_all()
    max_abs_score = math.sqrt(query_stats.squares.max() * candidate_stats.squares.max())
    exact_products = _InnerProducts(
        query_stats.vectors, candidate_stats.vectors, work, max_abs_score
    )

    def meets_threshold(bounds: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.maximum(bounds, -(2.0**63)) >= (thresholds - tolerance)[rows]

    all_query_idx = np.arange(len(queries))[:, None]
    top_k = np.empty((3, 0), np.int64)
    splits = [
        4 * k << shift
        for shift in range(0, 64, 3)
        if 4 * k << shift < len(candidate_ids)
    ]
    scan_order = np.argpartition(
        candidate_stats.squares - 2 * coarse_bounds, [0, *splits]
    )
    for batch in np.hsplit(scan_order, splits):
        query_idx, batch_pos = np.nonzero(
            meets_threshold(coarse_bounds[all_query_idx, batch], all_query_idx)
        )
        candidate_idx = batch[query_idx, batch_pos]
        for level in levels:
            keep_mask = meets_threshold(level.of(query_idx, candidate_idx), query_idx)
            query_idx = query_idx[keep_mask]
            candidate_idx = candidate_idx[keep_mask]
        scores = exact_products.of(query_idx, candidate_idx)
        is_hit = scores >= thresholds[query_idx]
        hits = np.stack(
            [query_idx[is_hit], candidate_ids[candidate_idx[is_hit]], scores[is_hit]]
        )

        top_k = np.hstack([top_k, hits[:, hits[1] != query_ids[hits[0]]]])
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
        thresholds[top_k[0, rank == k]] = top_k[2, rank == k]
        top_k = top_k[:, rank <= k]
    return top_k


class _InnerProducts:
    """Inner products between the rows of two matrices.

    For integer matrices, ``max_abs_score`` must bound the magnitude of every product.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        work: Counter,
        max_abs_score: float = 0,
    ) -> None:
        self._left = left
        self._right = right
        self._work = work
        self._limit = max_abs_score
        self._all: np.ndarray | None = None

    def of_all(self) -> np.ndarray:
        if self._all is None:
            self._work[self._left.shape[1]] += len(self._left) * len(self._right)
            self._all = np.matmul(self._left, self._right.T, dtype=np.float64)
        return self._all

    def of(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return the inner products for the given index pairs.

        When most pairs are requested, one floating-point matrix multiplication is much cheaper.
        """
        if 2 * len(rows) > len(self._left) * len(self._right) and self._limit < 2.0**52:
            return self.of_all()[rows, columns].astype(self._left.dtype, copy=False)
        self._work[self._left.shape[1]] += len(rows)
        limits = np.iinfo(np.int64)
        products = np.empty(len(rows), self._left.dtype)
        for start in range(0, len(rows), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            left = self._left.take(rows[batch], 0)
            right = self._right.take(columns[batch], 0)
            if self._limit < 2.0**62:
                products[batch] = np.einsum("ij,ij->i", left, right)
            else:
                products[batch] = (
                    (left.astype(object) * right).sum(1).clip(limits.min, limits.max)
                )
        return products


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix
