"""The analysis job: rank cities and skills, cluster the cities, and explain the clusters."""

from pyspark.sql import DataFrame

from payatlas.models.archetypes import archetype_assignments, city_clusters
from payatlas.models.cluster_explainer import ClusterExplainer
from payatlas.operators.insights import market_insights
from payatlas.operators.mentions import aggregate_mentions
from payatlas.operators.skills import skill_pay
from payatlas.operators.staging import stage_postings
from payatlas.plans.concurrency import run_concurrently
from payatlas.sources.tables import (
    CITY_CLUSTERS,
    CITY_MART,
    FEATURE_IMPORTANCE,
    MARKET_INSIGHTS,
    RAW_POSTINGS,
    TableStore,
)


def run_analysis(tables: TableStore) -> DataFrame:
    """Overwrite the insight, cluster and importance tables, and return each city's archetype.

    Requires the raw table and the mart published by `refresh.build_models`.
    """
    run_concurrently(
        tables.spark,
        lambda: store_insights(tables),
        lambda: store_importance(tables, store_clusters(tables)),
    )
    return archetype_assignments(tables.read(CITY_CLUSTERS))


def store_insights(tables: TableStore) -> DataFrame:
    """Write the market insights: hidden-gem and value-trap cities, and highest-paying skills."""
    raw = tables.read(RAW_POSTINGS)
    skill_salaries = skill_pay(aggregate_mentions(raw, stage_postings(raw)))
    return tables.replace_table(
        MARKET_INSIGHTS, market_insights(tables.read(CITY_MART), skill_salaries)
    )


def store_clusters(tables: TableStore) -> DataFrame:
    """Write the city mart rows enriched with each city's cluster and archetype."""
    return tables.replace_table(CITY_CLUSTERS, city_clusters(tables.read(CITY_MART)))


def store_importance(tables: TableStore, clusters: DataFrame) -> DataFrame:
    """Write the feature importances for each archetype."""
    return tables.replace_table(
        FEATURE_IMPORTANCE, ClusterExplainer.fit(clusters).importance()
    )
