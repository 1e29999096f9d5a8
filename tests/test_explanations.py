"""Test the cluster classifier and check its SHAP values against the Shapley definition."""

import itertools

import numpy as np
import pytest

from payatlas.models.archetypes import CITY_FEATURES
from payatlas.models.cluster_explainer import ClusterExplainer
from payatlas.schemas import CITY_KEY


@pytest.fixture(scope="module")
def explainer(clusters):
    return ClusterExplainer.fit(clusters)


@pytest.fixture(scope="module")
def predictions(explainer):
    return explainer.predictions().toPandas().sort_values(list(CITY_KEY))


@pytest.fixture(scope="module")
def values(explainer):
    return explainer.shap_values().toPandas()


def expected_class_shares(nodes, node_id, point, coalition):
    """Return a tree's class probabilities for a point, marginalizing features not in `coalition`."""
    node = nodes[node_id]
    counts = np.array(node.impurityStats)
    if node.leftChild < 0:
        return counts / counts.sum()
    children = node.leftChild, node.rightChild
    if node.split.featureIndex in coalition:
        goes_right = (
            point[node.split.featureIndex] > node.split.leftCategoriesOrThreshold[0]
        )
        return expected_class_shares(nodes, children[int(goes_right)], point, coalition)
    weighted = (
        sum(nodes[c].impurityStats) * expected_class_shares(nodes, c, point, coalition)
        for c in children
    )
    return sum(weighted) / counts.sum()


def test_forest_predicts_cluster_labels(predictions):
    probabilities = predictions.filter(like="probability_").to_numpy()
    assert np.allclose(probabilities.sum(axis=1), 1)
    assert (probabilities.argmax(axis=1) == predictions.predicted_cluster_id).all()
    assert (predictions.predicted_cluster_id == predictions.cluster_id).mean() >= 0.95


def test_base_and_shap_values_sum_to_predicted_probabilities(predictions, values):
    per_cluster = values.groupby([*CITY_KEY, "cluster_id"], dropna=False)
    reconstructed = per_cluster.base_value.first() + per_cluster.shap_value.sum()
    probabilities = predictions.filter(like="probability_").to_numpy().ravel()
    assert len(values) == 16 * len(predictions)
    assert np.allclose(reconstructed, probabilities, rtol=0, atol=1e-12)
    assert np.allclose(
        per_cluster.probability.first(), probabilities, rtol=0, atol=1e-12
    )


def test_shap_values_equal_mean_marginal_contributions_over_all_permutations(
    spark, explainer, predictions, values, tmp_path
):
    explainer.forest.save(str(tmp_path / "forest"))
    trees = {}
    for row in spark.read.parquet(str(tmp_path / "forest" / "data")).collect():
        trees.setdefault(row.treeID, {})[row.nodeData.id] = row.nodeData

    def evaluate_coalition(point, coalition):
        return np.mean(
            [
                expected_class_shares(nodes, 0, point, coalition)
                for nodes in trees.values()
            ],
            axis=0,
        )

    permutations = list(itertools.permutations(range(len(CITY_FEATURES))))
    for _, city in predictions.dropna().groupby("cluster_id").head(1).iterrows():
        point, expected = city[list(CITY_FEATURES)].tolist(), np.zeros((4, 4))
        for order in permutations:
            contributions = np.diff(
                [evaluate_coalition(point, order[:size]) for size in range(5)], axis=0
            )
            expected[list(order)] += contributions / len(permutations)
        city_shap = values[
            (values.city == city.city) & (values.location_tier == city.location_tier)
        ]
        actual = city_shap.pivot(
            index="feature", columns="cluster_id", values="shap_value"
        )
        assert np.allclose(
            actual.loc[list(CITY_FEATURES)], expected, rtol=0, atol=1e-12
        )


def test_importance_is_mean_absolute_shap_over_all_cities(explainer, values):
    expected = (
        values.shap_value.abs().groupby([values.cluster_id, values.feature]).mean()
    )
    importance = (
        explainer.importance().toPandas().sort_values(["cluster_id", "feature"])
    )
    assert np.allclose(importance.mean_abs_shap, expected)
