"""City affordability per job title, measured by disposable income after living costs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.functions.money import rounded_sort_key, difference, round_half_up
from payatlas.operators.costs import with_expenses
from payatlas.operators.locations import EmployerLocations, aggregate_by_resolved_city
from payatlas.operators.ranking import top_k
from payatlas.operators.tallies import mean_salary, roll_up


def title_city_incomes(
    postings: DataFrame, costs: DataFrame, locations: EmployerLocations
) -> DataFrame:
    """Compute disposable income per title and city, resolving remote jobs to employer locations."""
    aggregates = aggregate_by_resolved_city(
        postings.dropna(subset="job_title"), locations, "job_title"
    )
    salaries = roll_up(aggregates, "job_title", "city").select(
        "job_title", "city", "postings", mean_salary().alias("avg_salary")
    )
    income = difference(F.col("avg_salary"), F.col("expenses"))
    return with_expenses(salaries, costs).withColumn("disposable_income", income)


def best_cities_by_title(
    incomes: DataFrame, k: int = 5, min_postings: int = 5
) -> DataFrame:
    """Return each title's top `k` cities by disposable income, among those with enough postings."""
    eligible = incomes.filter(F.col("postings") >= min_postings)
    order_by = [rounded_sort_key(F.col("disposable_income")).desc(), "city"]
    return top_k(eligible, ["job_title"], order_by, k).select(
        "job_title",
        "rank",
        "city",
        "postings",
        "avg_salary",
        "expenses",
        "disposable_income",
    )


def unaffordable_cities_by_title(incomes: DataFrame) -> DataFrame:
    """Per title, count all cities and those with pay below expenses; find the least affordable."""
    rounded = incomes.withColumn("income", round_half_up(F.col("disposable_income"), 9))
    least_affordable = F.min(F.struct("income", "city"))
    return rounded.groupBy("job_title").agg(
        F.count("*").alias("cities"),
        F.count_if(F.col("income") < 0).alias("unaffordable_cities"),
        least_affordable["city"].alias("worst_city"),
        least_affordable["income"].alias("worst_income"),
    )
