"""Ingestion, staging and data quality queries for job postings."""

from pyspark.sql import DataFrame, SparkSession

from payatlas.market import Market
from payatlas.operators import locations, quality, staging
from payatlas.plans import refresh
from payatlas.sources import csv_files


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns and the accepted and rejected line counts for each CSV export."""
    return csv_files.load_report(Market(spark, data_dir).table("posting_lines"))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and columns of the raw table."""
    return quality.table_summary(Market(spark, data_dir).raw)


def stage_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings that have a salary and a city."""
    return Market(spark, data_dir).postings


def stage_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each posting's skill list into one row per skill."""
    return staging.stage_skills(Market(spark, data_dir).raw)


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cost table, staging views and city mart, and report row and column counts."""
    return refresh.describe_models(
        refresh.build_scratch_warehouse(Market(spark, data_dir))
    )


def posting_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw postings that fail each data quality check."""
    market = Market(spark, data_dir)
    return quality.posting_quality_report(market.raw, market.costs)


def resolve_remote_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting with its resolved city and the resolution method."""
    market = Market(spark, data_dir)
    return locations.resolve_remote_cities(market.postings, market.locations).select(
        "job_id", "company", "posted_city", "location_tier", "city", "resolved_by"
    )
