"""City recommendation queries."""

from pyspark.sql import DataFrame, SparkSession

from payatlas.market import Market
from payatlas.models.archetypes import city_clusters, city_profiles
from payatlas.models.salary import SalaryModel
from payatlas.operators import recommendations
from payatlas.operators.economics import city_economics
from payatlas.operators.estimates import Scorer, group_mean_scorer
from payatlas.operators.recommendations import CityRecommender
from payatlas.plans.concurrency import run_concurrently
from payatlas.queries.archetypes import median_split_archetypes


def recommend_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three cities per request using the salary model, each with a verdict."""
    market = Market(spark, data_dir)
    profile_totals_df = market.profile_tallies
    recommender, clusters_df = run_concurrently(
        spark,
        lambda: _build_recommender(market, SalaryModel.fit(profile_totals_df).score),
        lambda: city_clusters(city_economics(profile_totals_df, market.costs)),
    )
    return recommender.recommend(
        market.table("city_requests"), city_profiles(clusters_df)
    )


def recommend_cities_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three cities per request using group mean salaries instead of a model."""
    market = Market(spark, data_dir)
    recommender, clusters_df = run_concurrently(
        spark,
        lambda: _build_recommender(market),
        lambda: median_split_archetypes(spark, data_dir),
    )
    top_cities_df = recommender.recommend(
        market.table("city_requests"), city_profiles(clusters_df)
    )
    return top_cities_df.drop("verdict")


def city_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate city for each request using group mean salaries."""
    market = Market(spark, data_dir)
    return _build_recommender(market).match_scores(market.table("city_requests"))


def candidate_city_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the salary in every candidate city for each requested industry and work mode."""
    market = Market(spark, data_dir)
    return _build_recommender(market).candidate_salaries(market.table("city_requests"))


def segment_job_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by city, industry and work mode for each filter set."""
    market = Market(spark, data_dir)
    return recommendations.segment_job_counts(market.postings, market.filter_sets)


def _build_recommender(market: Market, scorer: Scorer | None = None) -> CityRecommender:
    scorer = scorer or group_mean_scorer(market.profile_tallies)
    return CityRecommender.of(
        market.profile_tallies, market.filter_sets, market.costs, scorer
    )
