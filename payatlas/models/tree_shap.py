"""Exact path-dependent Tree SHAP for an MLlib random forest classifier, as one Spark aggregation.

Follows Lundberg, Erion and Lee, "Consistent Individualized Feature Attribution for Tree Ensembles"
(2018). Each leaf has a lower and upper bound per feature. A present feature weights the leaf by 1
if the row is within those bounds and 0 otherwise; an absent feature weights it by the fraction of
training rows that its splits route towards the leaf. The leaf's weight is the product over
features, and the Shapley values of such a product are integrals of a polynomial (Owen,
"Multilinear Extensions of Games", 1972). Gauss-Legendre quadrature evaluates these exactly,
without enumerating feature subsets.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from payatlas.functions.literals import typed_literal
from payatlas.storage import new_scratch_path

_LEAVES_TYPE = (
    "array<struct<_low: array<double>, _high: array<double>, _share: array<double>, "
    "_votes: array<double>>>"
)


def shap_values(
    forest: RandomForestClassificationModel,
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
) -> DataFrame:
    """Compute the contribution of each `feature` to each `class_id`'s `probability`, per row.

    `keys` must uniquely identify a row. A row's SHAP values for a class sum to that probability
    minus the class's `base_value`.
    """
    leaves = typed_literal(list(_extract_leaves(df.sparkSession, forest)), _LEAVES_TYPE)
    lower = F.col("_low")
    upper = F.col("_high")
    fractions_array = F.col("_share")
    in_bounds = [
        ((F.col(feature) > lower[axis]) & (F.col(feature) <= upper[axis])).cast(
            "double"
        )
        for axis, feature in enumerate(features)
    ]
    fractions = [fractions_array[axis] for axis in range(len(features))]
    weights = {
        "base_value": math.prod(fractions),
        "probability": math.prod(in_bounds),
        **{
            f"_shap_{axis}": value
            for axis, value in enumerate(_product_shapley_values(in_bounds, fractions))
        },
    }
    totals = (
        df.select(*keys, *features, F.inline(leaves))
        .withColumns(weights)
        .select("*", F.posexplode("_votes").alias("class_id", "_vote"))
        .groupBy(*keys, *features, "class_id")
        .agg(*(F.sum(F.col(name) * F.col("_vote")).alias(name) for name in weights))
    )
    feature_structs = [
        F.struct(
            F.lit(feature).alias("feature"),
            F.col(feature).cast("double").alias("feature_value"),
            F.col(f"_shap_{axis}").alias("shap_value"),
        )
        for axis, feature in enumerate(features)
    ]
    attributions = F.inline(F.array(feature_structs))
    return totals.select(*keys, "class_id", attributions, "base_value", "probability")


def _product_shapley_values(
    present_factors: Sequence[Column], absent_factors: Sequence[Column]
) -> Iterator[Column]:
    """Yield the Shapley values of a product, given each feature's present and absent factor."""
    nodes, node_weights = np.polynomial.legendre.leggauss(
        math.ceil(len(present_factors) / 2)
    )
    deltas = [
        present - absent for present, absent in zip(present_factors, absent_factors)
    ]
    interpolated_factors = [
        [
            absent + delta * float((node + 1) / 2)
            for absent, delta in zip(absent_factors, deltas)
        ]
        for node in nodes
    ]
    for axis, delta in enumerate(deltas):
        yield delta * sum(
            math.prod(factors[:axis] + factors[axis + 1 :], start=float(weight) / 2)
            for factors, weight in zip(interpolated_factors, node_weights)
        )


def _extract_leaves(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> Iterator[dict]:
    """Yield the feature bounds, cover fractions and class votes of every leaf.

    PySpark exposes a forest's training counts only in the saved model. They are safe to collect,
    being no larger than the model that is already in memory.
    """
    model_path = new_scratch_path(spark, "forest")
    forest.save(model_path)
    node_rows = spark.read.parquet(f"{model_path}/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
    # Skip trees with an empty bootstrap sample, as they do not contribute to predictions.
    nonempty_trees = [
        tree_id
        for tree_id in range(forest.getNumTrees)
        if sum(nodes[tree_id, 0].impurityStats)
    ]

    def traverse(
        tree_id: int, node: Row, lower: list, upper: list, fractions: list
    ) -> Iterator[dict]:
        cover = sum(node.impurityStats)
        if node.leftChild < 0:
            votes = [
                count / cover / len(nonempty_trees) for count in node.impurityStats
            ]
            yield {"_low": lower, "_high": upper, "_share": fractions, "_votes": votes}
            return
        axis, [threshold] = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        child_bounds = {
            node.leftChild: (
                lower,
                _replace_at(upper, axis, min(upper[axis], threshold)),
            ),
            node.rightChild: (
                _replace_at(lower, axis, max(lower[axis], threshold)),
                upper,
            ),
        }
        for child_id, bounds in child_bounds.items():
            child = nodes[tree_id, child_id]
            child_fractions = _replace_at(
                fractions, axis, fractions[axis] * sum(child.impurityStats) / cover
            )
            yield from traverse(tree_id, child, *bounds, child_fractions)

    root_state = [
        [initial] * forest.numFeatures for initial in (-math.inf, math.inf, 1.0)
    ]
    for tree_id in nonempty_trees:
        yield from traverse(tree_id, nodes[tree_id, 0], *root_state)


def _replace_at(values: list, index: int, value: float) -> list:
    return [*values[:index], value, *values[index + 1 :]]
