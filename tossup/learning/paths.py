"""Similarity search and clustering of contests by their forecast time series."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.functions.names import typed_literal
from tossup.operators.neighbors import nearest_neighbors
from tossup.sources.scratch import materialize, materialize_with


def build_forecast_paths(daily_probs: DataFrame) -> DataFrame:
    """Build each contest's ``path`` and ``days_seen`` from one source's daily ``prob`` values.

    A path is a mean-centered time series with one element per distinct day in the input.
    Days missing for a contest are filled with 0.
    """
    indexed_probs = daily_probs.selectExpr("contest", "unix_date(day) AS day", "prob")
    indexed_probs, metrics = materialize_with(
        indexed_probs, F.expr("collect_set(day) AS calendar")
    )
    return materialize(
        indexed_probs.groupBy("contest")
        .agg(
            F.expr("map_from_entries(collect_list(struct(day, prob))) AS probs"),
            F.expr("avg(prob) AS level"),
            F.expr("count(*) AS days_seen"),
        )
        .withColumn(
            "calendar", typed_literal(sorted(metrics["calendar"]), "array<int>")
        )
        .selectExpr(
            "contest",
            "days_seen",
            "transform(calendar, day -> coalesce(try_element_at(probs, day) - level, 0)) AS path",
        )
    )


def find_similar_contests(
    paths: DataFrame, k: int = 5, recall: float = 0.98
) -> DataFrame:
    """Find each contest's ``k`` nearest neighbors in the output of `build_forecast_paths`."""
    vectors = paths.selectExpr("contest AS id", "path AS vector")
    return nearest_neighbors(vectors, vectors, k, recall).withColumnRenamed(
        "id", "contest"
    )


def assign_clusters(
    paths: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Add a k-means ``cluster_id`` to the output of `build_forecast_paths`."""
    if paths.isEmpty():
        return paths.withColumn("cluster_id", F.lit(0))
    vectors = paths.withColumn("features", array_to_vector("path"))
    kmeans = KMeans(
        predictionCol="cluster_id", k=num_clusters, maxIter=30, tol=1e-6, seed=seed
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")


def compute_centroids(clustered_paths: DataFrame) -> DataFrame:
    """Compute each cluster's size (``contests``) and centroid (``mean_path``)."""
    mean_path = vector_to_array(Summarizer.mean(array_to_vector("path")))
    return clustered_paths.groupBy("cluster_id").agg(
        F.expr("count(*) AS contests"), mean_path.alias("mean_path")
    )


def compute_centroid_distances(
    clustered_paths: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Compute the Euclidean distance from each contest's path to its cluster centroid."""
    squared_diffs = (
        "zip_with(path, mean_path, (own, mean) -> (own - mean) * (own - mean))"
    )
    # Broadcast the centroids, since there is only one row per cluster.
    return clustered_paths.join(F.broadcast(centroids), "cluster_id").selectExpr(
        "contest",
        "days_seen",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )
