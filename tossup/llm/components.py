"""Connected components of a graph stored as an edge list.

This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). It converges in few iterations even on long chains and never collects adjacency lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.sources.scratch import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have the same two columns, with ``root`` less than ``node`` in every row.
    """
    edges = materialize(edges.select("node", "root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("root").alias("least"))
    )
    return degrees.filter("least < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to the smallest node in its neighborhood."""
    min_neighbors = (
        edges.groupBy("node").agg(F.min("root").alias("least")).toDF("root", "least")
    )
    joined = edges.join(min_neighbors, "root", "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("least"))
    new_edges = edges.join(min_neighbors, "node").select(
        F.explode(F.array("node", "root")), "least"
    )
    return new_edges.toDF("node", "root").filter("node != root").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))
