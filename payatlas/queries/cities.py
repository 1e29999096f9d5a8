"""Queries comparing salaries with the cost of living by city."""

from pyspark.sql import DataFrame, SparkSession

from payatlas.market import Market
from payatlas.operators import affordability, economics, insights, kpis, pay_gaps
from payatlas.operators.mentions import aggregate_mentions
from payatlas.operators.skills import skill_pay
from payatlas.sources.tables import CITY_MART
from payatlas.sources.warehouse import TableFolder


def city_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the city mart: salary, living costs and disposable income per city."""
    return TableFolder.scratch(spark).replace_table(
        CITY_MART, Market(spark, data_dir).city_mart
    )


def market_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom five cities by disposable income and the five best-paid skills."""
    market = Market(spark, data_dir)
    skill_pay_df = skill_pay(aggregate_mentions(market.raw, market.postings))
    return insights.market_insights(market.city_mart, skill_pay_df)


def geo_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return city economics per filter set, attributing remote jobs to the employer's city."""
    return economics.geo_economics(Market(spark, data_dir).filtered_cities)


def geo_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join `geo_economics` with city coordinates."""
    coordinates_df = Market(spark, data_dir).table("city_coordinates")
    return economics.map_points(geo_economics(spark, data_dir), coordinates_df)


def city_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank `geo_economics` by disposable income and paginate it with ten rows per page."""
    return economics.city_table(geo_economics(spark, data_dir))


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for the whole market."""
    market = Market(spark, data_dir)
    return kpis.overall_kpis(market.postings, market.costs)


def filtered_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for each filter set."""
    market = Market(spark, data_dir)
    return kpis.filtered_kpis(market.filtered_cities, market.filter_sets)


def kpis_for_all_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a KPI cube over job title, experience level and work mode."""
    market = Market(spark, data_dir)
    return kpis.kpis_for_all_selections(market.postings, market.costs, market.locations)


def best_cities_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by disposable income for each job title."""
    return affordability.best_cities_by_title(
        _title_city_incomes(Market(spark, data_dir))
    )


def unaffordable_cities_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cities where expenses exceed the mean salary for each job title."""
    return affordability.unaffordable_cities_by_title(
        _title_city_incomes(Market(spark, data_dir))
    )


def remote_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare remote and local salaries by city and experience level."""
    market = Market(spark, data_dir)
    return pay_gaps.remote_pay_gap(market.postings, market.locations)


def employer_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employer's salaries with the market mean for the same title, level and city."""
    return pay_gaps.employer_pay_premium(Market(spark, data_dir).postings)


def _title_city_incomes(market: Market) -> DataFrame:
    return affordability.title_city_incomes(
        market.postings, market.costs, market.locations
    )
