"""A random forest trained with Spark ML and evaluated as a native Spark expression."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.expressions import let
from orderlake.sources.scratch import Scratch


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees, stored as parallel lists. A leaf's child indices point to itself."""

    roots: list[int]
    depth: int
    feature: list[int]
    threshold: list[float]
    left: list[int]
    right: list[int]
    positive_share: list[float]

    @classmethod
    def fit(cls, train_df: DataFrame, n_trees: int, depth: int) -> Forest:
        """Train on a numeric ``features`` array and a 0/1 ``label``. Both classes must be present."""
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=0
        )
        model = classifier.fit(
            train_df.select(array_to_vector("features").alias("features"), "label")
        )
        with Scratch(train_df.sparkSession) as scratch:
            model.save(f"{scratch.path}/model")
            model_df = train_df.sparkSession.read.parquet(f"{scratch.path}/model/data")
            nodes = model_df.select("treeID", "nodeData.*").collect()

        node_index = {(node.treeID, node.id): i for i, node in enumerate(nodes)}
        return cls(
            roots=[node_index[tree, 0] for tree in range(n_trees)],
            depth=depth,
            feature=[max(node.split.featureIndex, 0) for node in nodes],
            threshold=[
                (node.split.leftCategoriesOrThreshold or [0.0])[0] for node in nodes
            ],
            left=[
                node_index.get((node.treeID, node.leftChild), i)
                for i, node in enumerate(nodes)
            ],
            right=[
                node_index.get((node.treeID, node.rightChild), i)
                for i, node in enumerate(nodes)
            ],
            positive_share=[
                node.impurityStats[1] / sum(node.impurityStats) for node in nodes
            ],
        )

    def probability(self, features: Column) -> Column:
        """Return the positive-class fraction of the leaf a row reaches, averaged over all trees."""
        feature, left, right = (
            _array_literal(n, "int") for n in (self.feature, self.left, self.right)
        )
        threshold, positive_share = (
            _array_literal(n, "double") for n in (self.threshold, self.positive_share)
        )

        def score_tree(values: Column, root: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_left = values[feature[node]] <= threshold[node]
                return F.when(goes_left, left[node]).otherwise(right[node])

            return positive_share[
                F.aggregate(F.array_repeat(F.lit(0), self.depth), root, descend)
            ]

        def sum_tree_scores(values: Column) -> Column:
            roots = _array_literal(self.roots, "int")
            return F.aggregate(
                roots, F.lit(0.0), lambda acc, root: acc + score_tree(values, root)
            )

        return let(features, sum_tree_scores) / len(self.roots)


def _array_literal(numbers: list, element_type: str) -> Column:
    """Build a large array that appears as a single literal in the query plan."""
    return F.split(F.lit(" ".join(map(repr, numbers))), " ").cast(
        f"array<{element_type}>"
    )
