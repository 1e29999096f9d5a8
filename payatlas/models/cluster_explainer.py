"""Explain city archetypes using the SHAP values of a surrogate classifier."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.models import tree_shap
from payatlas.models.archetypes import ARCHETYPES, CITY_FEATURES
from payatlas.models.forests import SEED, TREES, repartition_deterministically
from payatlas.schemas import CITY_KEY
from payatlas.storage import materialize

# Maximum tree depth supported by MLlib.
_MAX_DEPTH = 30


@dataclass(frozen=True)
class ClusterExplainer:
    """A random forest that predicts the cluster from unscaled features, and its training data."""

    forest: RandomForestClassificationModel
    cities: DataFrame

    @classmethod
    def fit(cls, clusters: DataFrame, trees: int = TREES, seed: int = SEED) -> Self:
        """Train on every clustered row of `archetypes.city_clusters`, with no holdout set."""
        clustered = clusters.dropna(subset="cluster_id")
        row_count = clustered.count()
        cities = materialize(
            repartition_deterministically(clustered, CITY_KEY, row_count)
        )
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(ARCHETYPES)}}
        label = (
            F.col("cluster_id").cast("double").alias("label", metadata=label_metadata)
        )
        estimator = RandomForestClassifier(
            numTrees=trees,
            seed=seed,
            maxDepth=_MAX_DEPTH,
            # One bin per city allows a split between any two cities.
            maxBins=max(2, row_count),
            featureSubsetStrategy="sqrt",
        )
        return cls(
            estimator.fit(_with_features(cities).select("features", label)), cities
        )

    def predictions(self) -> DataFrame:
        """Return each city's features, actual and predicted cluster, and class probabilities."""
        probs = vector_to_array(F.col("probability"))
        predicted_cluster = F.array_position(probs, F.array_max(probs)) - 1
        return self.forest.transform(_with_features(self.cities)).select(
            *CITY_KEY,
            *CITY_FEATURES,
            "cluster_id",
            predicted_cluster.cast("int").alias("predicted_cluster_id"),
            *(
                probs[cluster].alias(f"probability_{cluster}")
                for cluster in range(len(ARCHETYPES))
            ),
        )

    def shap_values(self) -> DataFrame:
        """Compute the SHAP value for each city, cluster and feature."""
        shap_df = tree_shap.shap_values(
            self.forest, self.cities, CITY_KEY, CITY_FEATURES
        )
        return shap_df.withColumnRenamed("class_id", "cluster_id")

    def importance(self) -> DataFrame:
        """Compute the mean absolute SHAP value per archetype and feature, over all cities."""
        labels = self.cities.select("cluster_id", "archetype").distinct()
        return (
            self.shap_values()
            .join(labels, "cluster_id")
            .groupBy("archetype", "feature", "cluster_id")
            .agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
        )


def _with_features(cities: DataFrame) -> DataFrame:
    return cities.withColumn("features", array_to_vector(F.array(*CITY_FEATURES)))
