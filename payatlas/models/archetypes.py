"""City archetypes: human-readable labels for clusters of cities with similar economics."""

import functools
import statistics
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.functions.money import rounded_sort_key, exact_mean
from payatlas.models.kmeans import fit_kmeans, sweep_kmeans
from payatlas.models.scaling import Scaler
from payatlas.operators.costs import COST_DEFAULTS
from payatlas.operators.ranking import add_global_rank, top_k
from payatlas.schemas import CITY_KEY
from payatlas.storage import materialize

WEALTH_HUBS = "Metro Wealth Hubs"
HIDDEN_GEMS = "High-Yield Hidden Gems"
COST_TRAPS = "Cost-of-Living Traps"
GROWTH_ZONES = "Budget Growth Zones"
# Maps (high salary, high expenses) to an archetype.
QUADRANTS = {
    (True, True): WEALTH_HUBS,
    (True, False): HIDDEN_GEMS,
    (False, True): COST_TRAPS,
    (False, False): GROWTH_ZONES,
}
ARCHETYPES = tuple(QUADRANTS.values())

CITY_FEATURES = (
    "avg_salary_lpa",
    "estimated_expenses_lpa",
    "total_jobs",
    "avg_company_rating",
)
_Z_SCORE_COLUMNS = ("salary_z", "expenses_z", "jobs_z", "rating_z")


def city_feature_scores(mart: DataFrame) -> DataFrame:
    """Return z-scores of the clustering features, dropping mart rows with a missing feature."""
    mart = materialize(mart)
    scaled = Scaler.fit(mart, CITY_FEATURES).transform(mart, _Z_SCORE_COLUMNS)
    return scaled.select(*CITY_KEY, *_Z_SCORE_COLUMNS)


def city_clusters(mart: DataFrame, seed: int = 42, restarts: int = 10) -> DataFrame:
    """Add a k-means `cluster_id` and its `archetype`; both are null if a feature is missing.

    Raises `TooFewPointsError` if fewer than four distinct rows have all features.
    """
    mart, k = materialize(mart), len(ARCHETYPES)
    clustering = fit_kmeans(mart, CITY_FEATURES, k, seed=seed, restarts=restarts)
    # Round so that floating-point error cannot put equal means on opposite sides of the median.
    means = clustering.scaler.unscale(clustering.means).round(9).tolist()
    labels = name_archetypes(
        {i: (salary, expenses) for i, (salary, expenses, *_) in enumerate(means)}
    )
    archetype = F.get(
        F.lit([labels[cluster] for cluster in range(k)]), F.col("cluster_id")
    )
    return clustering.assign(mart).select(
        *mart.columns, "cluster_id", archetype.alias("archetype")
    )


def cluster_archetypes(clusters: DataFrame) -> DataFrame:
    """Return each cluster's row count, unweighted mean salary and expenses, and archetype."""
    return (
        clusters.dropna(subset="cluster_id")
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("city_rows"),
            exact_mean("avg_salary_lpa").alias("mean_salary"),
            exact_mean("estimated_expenses_lpa").alias("mean_expenses"),
            F.any_value("archetype").alias("archetype"),
        )
    )


def quadrant_archetypes(means: Mapping[int, tuple[float, float]]) -> dict[int, str]:
    """Label clusters by whether salary and expenses are at or above the median across clusters."""
    median_salary, median_expenses = map(statistics.median, zip(*means.values()))
    return {
        cluster: QUADRANTS[salary >= median_salary, expenses >= median_expenses]
        for cluster, (salary, expenses) in means.items()
    }


def name_archetypes(means: Mapping[int, tuple[float, float]]) -> dict[int, str]:
    """Assign archetypes by quadrant, falling back to descending salary order if labels collide."""
    labels = quadrant_archetypes(means)
    if len(set(labels.values())) == len(ARCHETYPES):
        return labels
    by_salary = sorted(means, key=lambda cluster: (-means[cluster][0], cluster))
    return dict(zip(by_salary, ARCHETYPES))


def median_split_archetypes(mart: DataFrame) -> DataFrame:
    """Label above-median incomes `HIDDEN_GEMS` and the rest `COST_TRAPS`, without clustering."""
    mart = materialize(mart)
    income = F.col("avg_disposable_income_lpa")
    is_above_median = rounded_sort_key(income) > rounded_sort_key(
        mart.agg(F.median(income)).scalar()
    )
    return mart.withColumns(
        {
            "cluster_id": F.when(is_above_median, 0).otherwise(1),
            "archetype": F.when(is_above_median, HIDDEN_GEMS).otherwise(COST_TRAPS),
        }
    )


def cluster_count_sweep(
    mart: DataFrame, cluster_counts: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Cluster the cities for each `k` in `cluster_counts`, for use with the elbow method."""
    mart = materialize(mart).dropna(subset=CITY_FEATURES)
    assignments = (
        clustering.assign(mart).select(
            F.lit(k).alias("k"),
            *CITY_KEY,
            "cluster_id",
            "squared_distance",
            F.lit(clustering.cost).alias("total_cost"),
        )
        for k, clustering in sweep_kmeans(mart, CITY_FEATURES, cluster_counts).items()
    )
    placeholder_exprs = "0 AS cluster_id", "0d AS squared_distance", "0d AS total_cost"
    empty_df = mart.limit(0).selectExpr("0 AS k", *CITY_KEY, *placeholder_exprs)
    return functools.reduce(DataFrame.unionByName, assignments, empty_df)


def city_profiles(clusters: DataFrame) -> DataFrame:
    """Build a per-city lookup of tier, costs and archetype, keeping each city's first tier."""
    deduplicated = top_k(clusters, ["city"], [F.asc_nulls_last("location_tier")], 1)
    return deduplicated.select(*CITY_KEY, *COST_DEFAULTS, "cluster_id", "archetype")


def archetype_assignments(clusters: DataFrame) -> DataFrame:
    """Return each city's salary and expenses, ranked by archetype and then by city name."""
    order_by = [F.asc_nulls_last(column) for column in ("archetype", *CITY_KEY)]
    return add_global_rank(clusters, order_by).select(
        *CITY_KEY, "rank", "archetype", "avg_salary_lpa", "estimated_expenses_lpa"
    )


def archetype_city_stats(filtered_cities: DataFrame, clusters: DataFrame) -> DataFrame:
    """Join filtered city metrics to the stored archetypes, without re-clustering per filter."""
    metric_columns = ("total_jobs", "avg_salary_lpa", "estimated_expenses_lpa")
    labelled = filtered_cities.join(
        city_profiles(clusters).select("city", "archetype"), "city", "left"
    )
    return labelled.select("filter_id", *CITY_KEY, *metric_columns, "archetype")
