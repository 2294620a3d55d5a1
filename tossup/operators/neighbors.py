"""Approximate nearest neighbor search that avoids an all-pairs comparison.

This is an inverted file (IVF) search (Jégou, Douze and Schmid, 2011). The corpus is partitioned
into cells around k-means centroids, and each query is compared only with the vectors in its
nearest cells. The number of cells to probe is estimated by running an exact search for a sample
of queries and measuring how many cells that sample needs to reach the target recall.

Large cells are split into tiles to bound the number of vectors held by each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tossup.operators.groups import first_rows
from tossup.operators.reshape import union_by_name
from tossup.sources.scratch import materialize, materialize_with

_MAX_CELLS = 32_768
_DISTANCES_PER_BATCH = 1_000_000
_MATCH_SCHEMA = "id string, neighbor string, distance double"

# Vectors that are equal to 12 decimal places are treated as duplicates.
_FINGERPRINT = "transform(vector, value -> rint(value * 1e12) + 0D)"


def nearest_neighbors(
    queries: DataFrame,
    corpus: DataFrame,
    count: int,
    recall: float = 0.98,
    tile_rows: int = 8_000,
    seed: int = 0,
    sample_size: int = 500,
) -> DataFrame:
    """Return each query's ``count`` nearest neighbors in the corpus.

    Both inputs need a unique string ``id`` and a ``vector``, and should be cheap to rescan. The
    output columns are ``id``, ``place`` (the rank), ``neighbor`` and ``distance``. Self-matches
    are excluded, and distances are exact Euclidean distances.

    ``recall`` is the target fraction of results that are true nearest neighbors, estimated on
    ``sample_size`` queries. A value of 1 makes the search exact.
    """
    corpus = _limit_duplicate_vectors(corpus, count)
    corpus, metrics = materialize_with(corpus, F.expr("count(*) AS n"))
    if not metrics["n"]:
        return _rank_neighbors(
            corpus.sparkSession.createDataFrame([], _MATCH_SCHEMA), count
        )

    centroids = _fit_centroids(
        corpus, max(min(isqrt(metrics["n"]), _MAX_CELLS), 2), seed
    )
    corpus = materialize(corpus.withColumn("cell", _nearest_cells(centroids, 1)[0]))
    cell_sizes = np.zeros(len(centroids), dtype=np.int64)
    for cell, size in corpus.groupBy("cell").count().collect():
        cell_sizes[cell] = size

    nprobe = len(centroids)
    if recall < 1:
        sample = (
            queries.orderBy(F.xxhash64(F.lit(seed), "id")).limit(sample_size).toArrow()
        )
        nprobe = _estimate_probe_depth(recall, sample, corpus, centroids, count)
    probes = queries.withColumn(
        "cells", _nearest_cells(centroids, nprobe, cell_sizes, count + 1)
    )
    tiles = _tiles(materialize(probes), corpus, tile_rows)
    matches = tiles.groupBy("cell", "tile_row", "tile_column").applyInArrow(
        lambda tile: _search_tile(tile, count), _MATCH_SCHEMA
    )
    return _rank_neighbors(matches, count)


def _limit_duplicate_vectors(corpus: DataFrame, count: int) -> DataFrame:
    """Keep at most ``count + 1`` copies of each vector: ``count`` neighbors plus a self-match."""
    keyed = corpus.selectExpr("id", "vector", f"{_FINGERPRINT} AS fingerprint")
    return first_rows(keyed, ["fingerprint"], ["id"], count + 1, "copy").select(
        "id", "vector"
    )


def _fit_centroids(corpus: DataFrame, num_cells: int, seed: int) -> np.ndarray:
    """Fit k-means for only two iterations, since convergence would skew cell sizes far more."""
    k_means = KMeans(k=num_cells, initMode="random", maxIter=2, seed=seed)
    model = k_means.fit(corpus.select(array_to_vector("vector").alias("features")))
    return np.array(model.clusterCenters())


def _nearest_cells(
    centroids: np.ndarray,
    nprobe: int,
    cell_sizes: np.ndarray | None = None,
    min_vectors: int = 0,
) -> Column:
    """Return each vector's ``nprobe`` nearest cells, adding more to reach ``min_vectors``."""

    @F.arrow_udf("array<int>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        cell_ids = []
        for _, distances in _squared_distances(_to_matrix(vectors), centroids):
            order = distances.argsort(axis=1)
            depths = np.full(len(order), nprobe)
            if cell_sizes is not None:
                num_below_min = (cell_sizes[order].cumsum(axis=1) < min_vectors).sum(
                    axis=1
                )
                depths = np.maximum(depths, num_below_min + 1)
            cell_ids += [
                row[:depth].tolist() for row, depth in zip(order, depths, strict=True)
            ]
        return pa.array(cell_ids, pa.list_(pa.int32()))

    return assign_cells("vector")


def _estimate_probe_depth(
    recall: float,
    sample: pa.Table,
    corpus: DataFrame,
    centroids: np.ndarray,
    count: int,
) -> int:
    """Estimate how many cells to probe to reach ``recall``, using one exact scan for the sample."""
    candidates = corpus.mapInArrow(
        partial(_search_sample_batches, sample, count), f"{_MATCH_SCHEMA}, cell int"
    )
    exact = first_rows(
        candidates, ["id"], ["distance", "neighbor"], count, "place"
    ).collect()
    if not exact:
        return 1
    distances = np.vstack(
        [d for _, d in _squared_distances(_to_matrix(sample["vector"]), centroids)]
    )
    dists_by_id = dict(zip(sample["id"].to_pylist(), distances, strict=True))
    depths = [
        np.sum(dists_by_id[row.id] <= dists_by_id[row.id][row.cell]) for row in exact
    ]
    return int(np.quantile(depths, recall, method="higher"))


def _search_sample_batches(
    sample: pa.Table, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _top_k_matches(sample, pa.table(batch), count, "cell").to_batches()


def _tiles(probes: DataFrame, corpus: DataFrame, tile_rows: int) -> DataFrame:
    """Tile each cell, replicating queries across a grid row and corpus vectors down a column."""
    combined = union_by_name(
        [
            probes.selectExpr(
                "id", "vector", "explode(cells) AS cell", "true AS is_query"
            ),
            corpus.selectExpr("id", "vector", "cell", "false AS is_query"),
        ]
    )
    grids = combined.groupBy("cell").agg(
        F.expr(f"1 + count_if(is_query) DIV {tile_rows} AS height"),
        F.expr(f"1 + count_if(NOT is_query) DIV {tile_rows} AS width"),
    )
    # Safe to broadcast: one row per cell, so at most _MAX_CELLS rows.
    return (
        combined.join(F.broadcast(grids), "cell")
        .selectExpr(
            "*", "explode(sequence(0, if(is_query, width, height) - 1)) AS along"
        )
        .selectExpr(
            *combined.columns,
            "if(is_query, pmod(xxhash64(id), height), along) AS tile_row",
            "if(is_query, along, pmod(xxhash64(id), width)) AS tile_column",
        )
    )


def _search_tile(tile: pa.Table, count: int) -> pa.Table:
    is_query = tile["is_query"].to_numpy()
    return _top_k_matches(tile.filter(is_query), tile.filter(~is_query), count)


def _top_k_matches(
    queries: pa.Table, corpus: pa.Table, count: int, *extra_cols: str
) -> pa.Table:
    """Return up to ``count + 1`` nearest matches per query, with ``extra_cols`` from the corpus."""
    query_idx = neighbor_idx = np.empty(0, dtype=np.int64)
    distance = np.empty(0)
    if queries.num_rows and corpus.num_rows:
        left = _to_matrix(queries["vector"])
        right = _to_matrix(corpus["vector"])
        k = min(count + 1, len(right))
        nearest = np.empty((len(left), k), dtype=np.int64)
        for batch_slice, distances in _squared_distances(left, right):
            nearest[batch_slice] = distances.argpartition(k - 1, axis=1)[:, :k]
        query_idx, neighbor_idx = np.repeat(np.arange(len(left)), k), nearest.ravel()
        distance = np.linalg.norm(left[query_idx] - right[neighbor_idx], axis=1)
    matches = pa.table(
        {
            "id": queries["id"].take(query_idx),
            "neighbor": corpus["id"].take(neighbor_idx),
            "distance": distance,
            **{name: corpus[name].take(neighbor_idx) for name in extra_cols},
        }
    )
    return matches.filter(pc.not_equal(matches["id"], matches["neighbor"]))


def _squared_distances(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield squared distances in batches of left rows, omitting each left row's squared norm."""
    squared_norms = (right * right).sum(axis=1)
    batch_size = max(_DISTANCES_PER_BATCH // len(right), 1)
    for start in range(0, len(left), batch_size):
        batch_slice = slice(start, start + batch_size)
        yield batch_slice, squared_norms - 2 * left[batch_slice] @ right.T


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def _rank_neighbors(matches: DataFrame, count: int) -> DataFrame:
    nearest = first_rows(matches, ["id"], ["distance", "neighbor"], count, "place")
    return nearest.select("id", "place", "neighbor", "distance")
