"""Segment employers and each job title's local markets, following the city archetype approach."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.functions.money import exact_mean
from payatlas.functions.text import clean_employer_name
from payatlas.models.archetypes import ARCHETYPES, QUADRANTS
from payatlas.models.kmeans import fit_kmeans, refine_centres
from payatlas.operators.costs import with_expenses
from payatlas.operators.tallies import mean_salary, aggregate_postings
from payatlas.storage import materialize

EMPLOYER_FEATURES = ("avg_salary", "avg_expenses", "log_postings", "avg_rating")


def employer_clusters(
    postings: DataFrame, costs: DataFrame, k: int = 4, tolerance: float = 0.002
) -> DataFrame:
    """Cluster employers by salary, living costs, posting count and rating, one row per employer.

    Unrated employers get a null `cluster_id`. Posting count is log-scaled so that the largest
    agency does not form its own cluster. Fitting stops when centres shift by less than `tolerance`
    standard deviations, which misassigns about 0.1% of employers near cluster boundaries.
    """
    employer_postings = postings.withColumn(
        "employer", clean_employer_name("company")
    ).dropna(subset="employer")
    employers = (
        with_expenses(employer_postings, costs)
        .groupBy("employer")
        .agg(
            F.count("*").alias("postings"),
            exact_mean("salary_lpa").alias("avg_salary"),
            exact_mean("expenses").alias("avg_expenses"),
            exact_mean("company_rating").alias("avg_rating"),
        )
    )
    features = materialize(employers.withColumn("log_postings", F.log1p("postings")))
    clustering = fit_kmeans(features, EMPLOYER_FEATURES, k, tolerance=tolerance)
    return clustering.assign(features).select(*employers.columns, "cluster_id")


def role_market_archetypes(
    postings: DataFrame, costs: DataFrame, min_postings: int = 5
) -> DataFrame:
    """Assign an archetype to each (job title, city) with enough postings and known expenses.

    Each k-means centre is initialized one standard deviation into its salary/expenses quadrant,
    so the labels keep their meaning and no random seed is needed.
    """
    salaries = aggregate_postings(
        postings.dropna(subset="job_title"), "job_title", "city"
    ).select("job_title", "city", "postings", mean_salary().alias("avg_salary"))
    enriched = with_expenses(
        salaries.filter(F.col("postings") >= min_postings), costs, default=None
    )
    markets = materialize(enriched.dropna(subset="expenses"))

    initial_centres = np.where(list(QUADRANTS), 1.0, -1.0)
    clustering = refine_centres(markets, ("avg_salary", "expenses"), initial_centres)
    archetype = F.get(F.lit(list(ARCHETYPES)), F.col("cluster_id"))
    return clustering.assign(markets).select(
        *markets.columns, archetype.alias("archetype")
    )
