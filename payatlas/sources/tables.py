"""Names of the tables that jobs publish, and the interface for table storage backends."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

RAW_POSTINGS = "raw_salaries"
REJECTED_LINES = "rejected_lines"
CITY_COSTS = "city_cost_of_living"
STAGED_POSTINGS = "stg_salaries"
STAGED_SKILLS = "stg_skills"
CITY_MART = "mart_city_economics"
CITY_CLUSTERS = "mart_city_clusters"
MARKET_INSIGHTS = "market_insights"
FEATURE_IMPORTANCE = "cluster_feature_importance"
SALARY_ESTIMATES = "salary_estimates"
RECOMMENDATIONS = "city_recommendations"


class TableStore(Protocol):
    """A store of named tables: a `TableFolder`, a catalog `Warehouse` or a JDBC `Database`."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame:
        """Read a table or view."""

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the stored table."""
