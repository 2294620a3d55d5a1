"""Bounded sampling of labeled rows for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tossup.llm.expressions import text_or_empty
from tossup.sources.scratch import materialize, materialize_with


def bottom_k_sample(df: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` rows with the smallest ``draw``, a 64-bit hash.

    Rows are pre-filtered to about twice that many. A limit alone would send up to ``size`` rows
    from every partition to a single task.
    """
    df, metrics = materialize_with(df, F.count("*").alias("rows"))
    fraction = (2 * size + 50) / max(metrics["rows"], 1)
    return (
        df.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction).orderBy("draw").limit(size)
    )


def sample_examples(
    docs: DataFrame, labels: DataFrame, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` distinct examples with ``text``, ``label`` and a random ``draw``.

    ``labels`` has ``doc_id`` and ``label`` columns; rows with a null in either are dropped. Labels
    are sampled first, so only ``size`` of them are broadcast and the corpus is not shuffled. Null
    text is treated as empty. If an id has several texts, the minimum is used.
    """
    valid_labels = (
        labels.select("doc_id", F.col("label").cast("int")).dropna().distinct()
    )
    hashed_labels = valid_labels.withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id", "label")
    )
    sampled_labels = F.broadcast(bottom_k_sample(hashed_labels, size))
    labeled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        sampled_labels, "doc_id"
    )
    deduped_by_id = labeled_docs.groupBy("draw", "label").agg(
        F.min("text").alias("text")
    )
    return materialize(
        deduped_by_id.groupBy("text", "label").agg(F.min("draw").alias("draw"))
    )
