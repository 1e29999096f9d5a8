"""KPIs: job count, mean salary, and the city with the highest disposable income."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.functions.labels import count_label, money_label
from payatlas.functions.money import rounded_sort_key
from payatlas.operators.costs import filter_costs_to_posted_cities
from payatlas.operators.economics import with_geo_figures, with_mart_figures
from payatlas.operators.filters import FILTER_FIELDS
from payatlas.operators.locations import EmployerLocations, aggregate_by_resolved_city
from payatlas.operators.tallies import pooled_mean_salary, roll_up, aggregate_postings
from payatlas.schemas import CITY_KEY

NO_CITY = "N/A"


def overall_kpis(postings: DataFrame, costs: DataFrame) -> DataFrame:
    """Return one row of overall KPIs. The top city comes from the mart, so it can be `Remote`."""
    income = F.col("avg_disposable_income_lpa")
    top_city = F.min(F.struct(income.isNull(), -income, "city", income.alias("income")))
    totals = with_mart_figures(aggregate_postings(postings, *CITY_KEY), costs).agg(
        F.coalesce(F.sum("postings"), F.lit(0)).alias("total_jobs"),
        F.coalesce(pooled_mean_salary(), F.lit(0.0)).alias("avg_salary_lpa"),
        F.coalesce(top_city["city"], F.lit(NO_CITY)).alias("top_city"),
        F.when(top_city.isNull(), 0.0)
        .otherwise(top_city["income"])
        .alias("top_income_lpa"),
    )
    return totals.withColumns(
        {
            "jobs_label": count_label(F.col("total_jobs")),
            "salary_label": money_label(F.col("avg_salary_lpa")),
        }
    )


def filtered_kpis(cities: DataFrame, filter_sets: DataFrame) -> DataFrame:
    """Compute KPIs per filter set from `economics.filtered_cities`, including unmatched sets."""
    padded = cities.unionByName(
        filter_sets.select("filter_id"), allowMissingColumns=True
    )
    return _aggregate_kpis(padded, "filter_id").fillna(
        0, ["total_jobs", "avg_salary_lpa"]
    )


def kpis_for_all_selections(
    postings: DataFrame, costs: DataFrame, locations: EmployerLocations
) -> DataFrame:
    """Compute KPIs for every combination of title, level and mode, where null means "all".

    A posting with a null dimension counts only toward "all" for that dimension. This differs from
    a standard cube, where it would also form a separate null group.
    """
    resolved = aggregate_by_resolved_city(
        postings, locations, "location_tier", *FILTER_FIELDS
    )
    partials = roll_up(resolved, *FILTER_FIELDS, *CITY_KEY)
    for field in FILTER_FIELDS:
        partials = partials.withColumn(
            field, F.explode(F.array_distinct(F.array(field, F.lit(None))))
        )
    aggregates = roll_up(partials, *FILTER_FIELDS, *CITY_KEY)
    return _aggregate_kpis(
        with_geo_figures(aggregates, filter_costs_to_posted_cities(costs, postings)),
        *FILTER_FIELDS
    )


def _aggregate_kpis(cities: DataFrame, *keys: str) -> DataFrame:
    """Aggregate city rows into KPIs. Null-tier rows count in totals but cannot be the top city."""
    income = F.col("avg_disposable_income_lpa")
    has_tier = F.col("location_tier").isNotNull()
    top_city = F.min(
        F.when(
            has_tier,
            F.struct(-rounded_sort_key(income), "city", income.alias("income")),
        )
    )
    has_jobs = F.sum(F.when(has_tier, F.col("jobs"))) > 0
    return cities.groupBy(*keys).agg(
        F.sum("postings").alias("total_jobs"),
        pooled_mean_salary().alias("avg_salary_lpa"),
        F.when(has_jobs, top_city["city"]).otherwise(NO_CITY).alias("top_city"),
        F.when(has_jobs, top_city["income"]).otherwise(0.0).alias("top_income_lpa"),
    )
