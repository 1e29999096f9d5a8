"""Supporting queries for the dashboard: filter options, default views and snapshots."""

from pyspark.sql import DataFrame, SparkSession

from payatlas.explorer import Explorer
from payatlas.market import Market
from payatlas.operators import selectors
from payatlas.operators.mentions import mentions_per_title
from payatlas.plans.dashboard import write_snapshot
from payatlas.sources.warehouse import TableFolder


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted options for each dashboard filter."""
    market = Market(spark, data_dir)
    title_mentions_df = mentions_per_title(market.raw, market.postings)
    return selectors.filter_options(market.postings, title_mentions_df)


def default_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job title with the most skill mentions."""
    market = Market(spark, data_dir)
    return selectors.default_title(mentions_per_title(market.raw, market.postings))


def default_skill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default skill-gap view: core, niche and premium skills for `default_title`."""
    return Explorer(Market(spark, data_dir)).skill_gaps()


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the city, skill and skill-gap datasets for all filter sets and return row counts."""
    return write_snapshot(Market(spark, data_dir), TableFolder.scratch(spark))
