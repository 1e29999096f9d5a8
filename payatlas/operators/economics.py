"""City economics: salary, disposable income and purchasing power by city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payatlas.functions.labels import income_band
from payatlas.functions.money import round_half_even, round_half_up
from payatlas.operators.costs import (
    fill_cost_defaults,
    join_costs,
    filter_costs_to_posted_cities,
    purchasing_power,
)
from payatlas.operators.filters import FILTER_FIELDS, roll_up_by_filter
from payatlas.operators.locations import (
    EmployerLocations,
    geocode_cities,
    aggregate_by_resolved_city,
)
from payatlas.operators.tallies import (
    mean_rating,
    mean_salary,
    roll_up,
    aggregate_postings,
)
from payatlas.schemas import CITY_KEY

MART_COLUMNS = (
    *CITY_KEY,
    "total_jobs",
    "avg_salary_lpa",
    "numbeo_index",
    "cost_of_living_index",
    "estimated_expenses_lpa",
    "avg_disposable_income_lpa",
    "purchasing_power_ratio",
    "avg_company_rating",
)


def city_salary_stats(aggregates: DataFrame) -> DataFrame:
    """Add the job count and the unrounded mean salary and rating to city aggregates."""
    return aggregates.withColumns(
        {
            "total_jobs": F.col("jobs"),
            "avg_salary_lpa": mean_salary(),
            "avg_company_rating": mean_rating(),
        }
    )


def with_mart_figures(aggregates: DataFrame, costs: DataFrame) -> DataFrame:
    """Add the mart columns to city aggregates, deriving income and ratio from the rounded salary."""
    means = {
        name: round_half_up(F.col(name))
        for name in ("avg_salary_lpa", "avg_company_rating")
    }
    metrics = purchasing_power(F.col("avg_salary_lpa"))
    stats = join_costs(city_salary_stats(aggregates).withColumns(means), costs)
    return stats.withColumns(
        {name: round_half_up(value) for name, value in metrics.items()}
    )


def city_economics(postings: DataFrame, costs: DataFrame) -> DataFrame:
    """Build the city mart: salary, costs, disposable income and purchasing power per city and tier.

    Metrics are rounded to two decimal places. `Remote` is treated as a city, a null tier forms its
    own group, and missing costs stay null.
    """
    return with_mart_figures(aggregate_postings(postings, *CITY_KEY), costs).select(
        *MART_COLUMNS
    )


def unrounded_city_economics(postings: DataFrame, costs: DataFrame) -> DataFrame:
    """Build the city mart without rounding, excluding postings with a null tier."""
    stats = city_salary_stats(
        aggregate_postings(postings.dropna(subset="location_tier"), *CITY_KEY)
    )
    metrics = purchasing_power(F.col("avg_salary_lpa"))
    return join_costs(stats, costs).withColumns(metrics).select(*MART_COLUMNS)


def with_geo_figures(aggregates: DataFrame, costs: DataFrame, *keys: str) -> DataFrame:
    """Add unrounded mart columns to city aggregates, using defaults for missing costs."""
    stats = fill_cost_defaults(join_costs(city_salary_stats(aggregates), costs, *keys))
    return stats.withColumns(purchasing_power(F.col("avg_salary_lpa")))


def filtered_cities(
    postings: DataFrame,
    costs: DataFrame,
    locations: EmployerLocations,
    filter_sets: DataFrame,
    all_postings: DataFrame | None = None,
) -> DataFrame:
    """Aggregate metrics per filter set, city and tier, resolving remote jobs to employer cities.

    Postings with a null tier are retained because the KPIs include them. A city's cost data applies
    if the city appears in any posting, so if `postings` is already filtered, the unfiltered data
    must be passed as `all_postings`.
    """
    resolved = aggregate_by_resolved_city(
        postings, locations, "location_tier", *FILTER_FIELDS
    )
    if all_postings is not None:
        aggregates = roll_up_by_filter(resolved, filter_sets, *CITY_KEY)
        return with_geo_figures(
            aggregates, filter_costs_to_posted_cities(costs, all_postings)
        )
    resolved = resolved.withColumn("is_named", F.col("city") == F.col("posted_city"))
    partials = roll_up_by_filter(
        resolved, filter_sets, *CITY_KEY, "is_named", unfiltered=True
    )
    partials = partials.withColumn(
        "is_named", F.max("is_named").over(Window.partitionBy("city"))
    )
    aggregates = roll_up(
        partials.dropna(subset="filter_id"), "filter_id", *CITY_KEY, "is_named"
    )
    flagged_costs = costs.withColumn("is_named", F.lit(True))
    return with_geo_figures(aggregates, flagged_costs, "is_named").drop("is_named")


def geo_economics(cities: DataFrame) -> DataFrame:
    """Select `filter_id` and the mart columns from `filtered_cities` rows with a non-null tier."""
    return cities.dropna(subset="location_tier").select("filter_id", *MART_COLUMNS)


def map_points(geo: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Add coordinates to `geo_economics` rows, dropping cities that cannot be geocoded."""
    return geocode_cities(geo, coordinates).select(
        "filter_id",
        *CITY_KEY,
        "lat",
        "lon",
        "total_jobs",
        "avg_salary_lpa",
        "numbeo_index",
        "estimated_expenses_lpa",
        "avg_disposable_income_lpa",
    )


def city_table(geo: DataFrame, page_size: int = 10) -> DataFrame:
    """Round `geo_economics` for display, rank by rounded income, paginate and add income bands."""
    metrics = {
        "salary": "avg_salary_lpa",
        "numbeo_index": "numbeo_index",
        "expenses": "estimated_expenses_lpa",
        "disposable_income": "avg_disposable_income_lpa",
        "ratio": "purchasing_power_ratio",
    }
    rounded = {name: round_half_even(F.col(source)) for name, source in metrics.items()}
    window = Window.partitionBy("filter_id").orderBy(
        F.desc("disposable_income"), *CITY_KEY
    )
    ranked = geo.withColumns(rounded).withColumn("rank", F.row_number().over(window))
    return ranked.select(
        "filter_id",
        "city",
        F.col("location_tier").alias("tier"),
        "rank",
        F.ceil(F.col("rank") / page_size).cast("int").alias("page"),
        F.col("total_jobs").alias("jobs"),
        *metrics,
        income_band(F.col("disposable_income")).alias("income_band"),
    )
