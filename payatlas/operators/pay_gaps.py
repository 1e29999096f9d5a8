"""Like-for-like pay comparisons: employer vs. market, and remote vs. local jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payatlas.functions.money import exact_mean, mean_of_units, percent_difference
from payatlas.functions.text import clean_employer_name
from payatlas.operators.joins import join_skewed
from payatlas.operators.locations import EmployerLocations, aggregate_by_resolved_city
from payatlas.operators.tallies import mean_salary, aggregate_postings
from payatlas.schemas import REMOTE

PEER_KEY = ("job_title", "experience_level", "city")
_HOT_PEER_GROUP_THRESHOLD = 300


def employer_pay_premium(postings: DataFrame, min_postings: int = 5) -> DataFrame:
    """Compute each employer's pay premium over all postings with the same title, level and city.

    Postings without an employer are excluded from the output but count toward peer averages.
    """
    metrics = F.col("postings").alias("peers"), mean_salary().alias("peer_salary")
    peer_groups = aggregate_postings(postings, *PEER_KEY).select(*PEER_KEY, *metrics)
    salaries = postings.select(
        clean_employer_name("company").alias("employer"), "salary_lpa", *PEER_KEY
    )
    is_hot = F.col("peers") >= _HOT_PEER_GROUP_THRESHOLD
    joined = join_skewed(
        salaries.dropna(subset="employer"), peer_groups, PEER_KEY, is_hot
    )
    employers = joined.groupBy("employer").agg(
        F.count("*").alias("postings"),
        exact_mean("salary_lpa").alias("avg_salary"),
        F.avg("peer_salary").alias("avg_peer_salary"),
    )
    premium = percent_difference(F.col("avg_salary"), F.col("avg_peer_salary"))
    return employers.filter(F.col("postings") >= min_postings).withColumn(
        "premium_pct", premium
    )


def remote_pay_gap(postings: DataFrame, locations: EmployerLocations) -> DataFrame:
    """Compare remote and local pay per city and level, using the employer's city for remote jobs."""
    with_level = postings.dropna(subset="experience_level")
    is_remote = F.col("posted_city") == REMOTE

    def aggregate_where(condition: Column) -> tuple[Column, Column]:
        job_count = F.sum(F.when(condition, F.col("postings")).otherwise(0))
        return job_count, mean_of_units(
            F.sum(F.when(condition, F.col("salary_units"))), job_count
        )

    remote_jobs, remote_salary = aggregate_where(is_remote)
    local_jobs, local_salary = aggregate_where(~is_remote)
    resolved = aggregate_by_resolved_city(with_level, locations, "experience_level")
    return resolved.groupBy("city", "experience_level").agg(
        remote_jobs.alias("remote_jobs"),
        local_jobs.alias("local_jobs"),
        remote_salary.alias("remote_salary"),
        local_salary.alias("local_salary"),
        percent_difference(remote_salary, local_salary).alias("gap_pct"),
    )
