"""A random forest trained with MLlib and evaluated as plain SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tossup.sources.scratch import scratch_folder


@dataclass(frozen=True)
class Forest:
    """A forest with one SQL expression per tree over the feature columns, serializable as text."""

    trees: Sequence[str]

    def probability(self) -> Column:
        """Return the fraction of label 1 in the row's leaf, averaged over all trees."""
        return F.expr(f"({' + '.join(self.trees)}) / {len(self.trees)}")


def fit_forest(
    examples: DataFrame, features: Sequence[str], n_trees: int, depth: int, seed: int
) -> Forest:
    """Fit a forest on the feature columns and ``label``, which must contain both 0 and 1."""
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples
    )
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=depth, minInstancesPerNode=2, seed=seed
    )
    # PySpark only exposes a fitted model's nodes through its saved files.
    path = scratch_folder(examples.sparkSession)
    classifier.fit(vectors).write().save(path)
    nodes_df = examples.sparkSession.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.*"
    )
    nodes = {(node.treeID, node.id): node for node in nodes_df.collect()}

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{node.impurityStats[1] / sum(node.impurityStats)!r}D"
        feature = features[node.split.featureIndex]
        threshold = node.split.leftCategoriesOrThreshold[0]
        left_sql = node_to_sql(tree_id, node.leftChild)
        right_sql = node_to_sql(tree_id, node.rightChild)
        return f"if(`{feature}` <= {threshold!r}D, {left_sql}, {right_sql})"

    return Forest([node_to_sql(tree_id, 0) for tree_id in range(n_trees)])
