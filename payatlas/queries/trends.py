"""Queries for hiring and salary trends over time."""

from pyspark.sql import DataFrame, SparkSession

from payatlas.market import Market
from payatlas.operators import trends


def monthly_salary_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean salary per month and work mode for each filter set."""
    market = Market(spark, data_dir)
    return trends.monthly_salary_by_mode(market.postings, market.filter_sets)


def market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hiring volume and mean salary over time for each saved trend view."""
    market = Market(spark, data_dir)
    trend_views = market.table("trend_views")
    return trends.market_trends(
        market.postings, market.locations, trend_views, market.filter_sets
    )


def hiring_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year hiring growth for each city."""
    market = Market(spark, data_dir)
    return trends.hiring_growth(market.postings, market.locations)


def skill_demand_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly demand and mean salary for each skill."""
    return trends.skill_demand_trends(Market(spark, data_dir).raw)
