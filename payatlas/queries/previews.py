"""Fast approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from payatlas.market import Market
from payatlas.operators import approximate
from payatlas.sources.warehouse import TableFolder


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quantiles per city and experience level.

    Quantiles are less sensitive to outliers than means.
    """
    market = Market(spark, data_dir)
    return approximate.salary_quantiles(market.postings, market.costs)


def approx_distinct_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct employers and jobs per city."""
    return approximate.distinct_employers(Market(spark, data_dir).postings)


def approx_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the skills that account for at least 0.5% of all mentions."""
    return approximate.dominant_skills(Market(spark, data_dir).raw)


def sampled_city_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a stratified sample of 500 postings per city and estimate city salaries from it."""
    market = Market(spark, data_dir)
    sample_df = approximate.sample_per_city(market.postings)
    stored_sample_df = TableFolder.scratch(spark).replace_table(
        "sampled_postings", sample_df
    )
    return approximate.sampled_city_salaries(stored_sample_df, market.costs)
