"""End-to-end pipeline from CSV exports to the dashboard tables."""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.models.archetypes import archetype_city_stats
from payatlas.models.salary import SalaryModel
from payatlas.operators import economics, skills, trends
from payatlas.operators.estimates import salary_estimates
from payatlas.operators.recommendations import CityRecommender
from payatlas.operators.skill_gaps import RoleSkills
from payatlas.plans.analysis import run_analysis
from payatlas.plans.concurrency import run_concurrently
from payatlas.plans.dashboard import DashboardData, LoadedMarket
from payatlas.plans.refresh import refresh_from_csv
from payatlas.schemas import CITY_KEY
from payatlas.sources.tables import RECOMMENDATIONS, SALARY_ESTIMATES, TableStore
from payatlas.storage import materialize

_VIEW_COLUMNS = ("selection_id", "item", "detail", "jobs", "figure", "archetype")
_CITY_ITEMS = ("filter_id", *CITY_KEY, "total_jobs")
# Source columns of each view, mapped by position to `_VIEW_COLUMNS`.
_VIEW_SOURCES = {
    "geo_economics": (*_CITY_ITEMS, "avg_disposable_income_lpa", None),
    "archetype_city_stats": (*_CITY_ITEMS, "avg_salary_lpa", "archetype"),
    "top_paying_skills": ("filter_id", "skill", None, "job_count", "avg_salary", None),
    "market_trends": (
        "view_id",
        "split_value",
        "period",
        "hiring_volume",
        "avg_salary",
        None,
    ),
    "core_skills": ("filter_id", "skill", "job_title", "mentions", "frequency", None),
}


def exports_to_dashboard(
    tables: TableStore, exports_path: str, costs_path: str, lookups_dir: str
) -> DataFrame:
    """Ingest, build and analyse in one store, and return the city view for all saved filter sets.

    Each step reads the stored output of upstream steps and overwrites whole tables, so an
    interrupted run can safely be restarted.
    """
    refresh_from_csv(tables, exports_path, costs_path)
    run_analysis(tables)
    market = DashboardData.from_tables(tables).market(lookups_dir)
    geo = economics.geo_economics(market.filtered_cities)
    return geo.join(market.costs.select("city", "archetype"), "city", "left").select(
        *_CITY_ITEMS,
        "avg_salary_lpa",
        "estimated_expenses_lpa",
        "avg_disposable_income_lpa",
        "archetype",
        F.lit(market.data.source).alias("source"),
    )


def serve_dashboard_tabs(market: LoadedMarket, output_store: TableStore) -> DataFrame:
    """Write all salary estimates and city recommendations, and return the other five tabs' rows."""
    _, geo, mentions = run_concurrently(
        market.spark,
        lambda: _store_responses(market, output_store),
        lambda: materialize(economics.geo_economics(market.filtered_cities)),
        lambda: materialize(market.mention_tallies()),
    )
    filter_sets = market.filter_sets
    trend_views = market.table("trend_views")
    views = {
        "geo_economics": geo,
        "archetype_city_stats": archetype_city_stats(geo, market.data.cities),
        "top_paying_skills": skills.top_paying_skills(
            skills.filtered_skill_stats(mentions, filter_sets)
        ),
        "market_trends": trends.market_trends(
            market.postings, market.locations, trend_views, filter_sets
        ),
        "core_skills": RoleSkills.of(mentions, market.postings, filter_sets).core(),
    }
    return functools.reduce(
        DataFrame.unionByName, (_to_view_schema(*view) for view in views.items())
    )


def _store_responses(market: LoadedMarket, output_store: TableStore) -> None:
    aggregates = market.profile_tallies
    costs = market.costs
    filter_sets = market.filter_sets
    scorer = SalaryModel.fit(aggregates).score
    estimates = salary_estimates(
        market.table("salary_profiles"), scorer, aggregates, costs, filter_sets
    )
    output_store.replace_table(SALARY_ESTIMATES, estimates)
    recommender = CityRecommender.of(aggregates, filter_sets, costs, scorer)
    recommendations = recommender.recommend(
        market.table("city_requests"), profiles=costs
    )
    output_store.replace_table(RECOMMENDATIONS, recommendations)


def _to_view_schema(name: str, view: DataFrame) -> DataFrame:
    columns = (
        F.col(source) if source else F.lit(None) for source in _VIEW_SOURCES[name]
    )
    return view.select(F.lit(name), *columns).toDF("view_name", *_VIEW_COLUMNS)
