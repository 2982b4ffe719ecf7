"""Gradient-boosted trees as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit(rows: DataFrame, features: Sequence[str], label: str, rounds: int = 12, depth: int = 3) -> GBTClassificationModel:
    """Boosted trees that tell label 1 from 0."""
    vectors = VectorAssembler(inputCols=list(features), outputCol="_features").transform(rows)
    return GBTClassifier(featuresCol="_features", labelCol=label, maxIter=rounds, maxDepth=depth, seed=1).fit(vectors)


def probability(model: GBTClassificationModel, features: Sequence[Column]) -> Column:
    """The model's probability of label 1, so that rows need no vectors and arrays can be scored in place."""

    def value(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(features[split.featureIndex()] <= float(split.threshold()), value(node.leftChild())).otherwise(value(node.rightChild()))

    total = sum((value(tree._call_java("rootNode")) * float(w) for tree, w in zip(model.trees, model.treeWeights)), F.lit(0.0))
    return 1 / (1 + F.exp(-2 * total))
