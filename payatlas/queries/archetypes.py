"""Clustering and cluster explainability queries for cities, employers and local job markets."""

from pyspark.sql import DataFrame, SparkSession

from payatlas.market import Market
from payatlas.models import archetypes, segments
from payatlas.models.cluster_explainer import ClusterExplainer
from payatlas.operators import economics
from payatlas.plans.analysis import run_analysis
from payatlas.plans.refresh import build_scratch_warehouse
from payatlas.sources.tables import CITY_CLUSTERS
from payatlas.sources.warehouse import TableFolder


def analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse models, run the full analysis job, and return each city's archetype."""
    return run_analysis(build_scratch_warehouse(Market(spark, data_dir)))


def city_feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of the four clustering features for each city."""
    return archetypes.city_feature_scores(Market(spark, data_dir).city_mart)


def city_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into four named archetypes and write the result to a table."""
    clusters_df = archetypes.city_clusters(Market(spark, data_dir).city_mart)
    return TableFolder.scratch(spark).replace_table(CITY_CLUSTERS, clusters_df)


def cluster_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, mean salary, mean expenses and archetype of each city cluster."""
    clusters_df = archetypes.city_clusters(Market(spark, data_dir).city_mart)
    return archetypes.cluster_archetypes(clusters_df)


def cluster_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well a random forest predicts each city's cluster from unscaled features."""
    return _fit_explainer(Market(spark, data_dir)).predictions()


def cluster_shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHAP values per city, cluster and feature."""
    return _fit_explainer(Market(spark, data_dir)).shap_values()


def cluster_shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHAP feature importance for each archetype."""
    return _fit_explainer(Market(spark, data_dir)).importance()


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities for each k from 2 to 8 and report the clustering cost."""
    return archetypes.cluster_count_sweep(Market(spark, data_dir).city_mart)


def archetype_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary and expenses per filter set and city, labelled with the stored archetypes."""
    geo_df = economics.geo_economics(Market(spark, data_dir).filtered_cities)
    return archetypes.archetype_city_stats(geo_df, city_clusters(spark, data_dir))


def median_split_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split unrounded city economics into two archetypes at the median disposable income."""
    market = Market(spark, data_dir)
    mart_df = economics.unrounded_city_economics(market.postings, market.costs)
    return archetypes.median_split_archetypes(mart_df)


def city_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate `median_split_archetypes` to one row per city."""
    return archetypes.city_profiles(median_split_archetypes(spark, data_dir))


def employer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employers into four clusters by salary, living costs, size and rating."""
    market = Market(spark, data_dir)
    return segments.employer_clusters(market.postings, market.costs)


def role_market_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an archetype to each combination of job title and city."""
    market = Market(spark, data_dir)
    return segments.role_market_archetypes(market.postings, market.costs)


def _fit_explainer(market: Market) -> ClusterExplainer:
    return ClusterExplainer.fit(archetypes.city_clusters(market.city_mart))
