"""Additive aggregates of postings.

Aggregates hold counts and sums, never means, so they can be re-aggregated after a join or across
batches. Most jobs aggregate the postings in their first shuffle with a map-side combine, so skew
on a city, title or employer adds no cost. Spark's column pruning removes unused measures all the
way down to the scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payatlas.functions.money import mean_of_units, to_units

# Row count, non-null job_id count, salary sum, non-null rating count, rating sum.
MEASURES = ("postings", "jobs", "salary_units", "rated", "rating_units")


def with_measures(postings: DataFrame) -> DataFrame:
    """Add the `MEASURES` columns, treating each posting as a single-row aggregate.

    Pre-aggregated input is returned unchanged, so it can be used in place of individual postings.
    """
    if set(MEASURES) <= set(postings.columns):
        return postings
    return postings.withColumns(
        {
            "postings": F.expr("1L"),
            "jobs": F.expr("bigint(job_id IS NOT NULL)"),
            "salary_units": to_units("salary_lpa"),
            "rated": F.expr("bigint(company_rating IS NOT NULL)"),
            "rating_units": to_units("company_rating"),
        }
    )


def aggregate_postings(postings: DataFrame, *keys: Column | str) -> DataFrame:
    """Group postings by `keys` and compute the `MEASURES`."""
    return roll_up(with_measures(postings), *keys)


def sum_columns(*measures: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.expr(f"sum(`{measure}`) AS `{measure}`") for measure in measures]


def roll_up(aggregates: DataFrame, *keys: Column | str) -> DataFrame:
    """Re-aggregate the `MEASURES` to the coarser grain given by `keys`."""
    return aggregates.groupBy(*keys).agg(*sum_columns(*MEASURES))


def mean_salary(count_column: str = "postings") -> Column:
    """Return the mean salary of an aggregated row, using `count_column` as the denominator."""
    return mean_of_units(F.col("salary_units"), F.col(count_column))


def pooled_mean_salary() -> Column:
    """Return an aggregate expression for the posting-weighted mean salary of aggregated rows."""
    return mean_of_units(F.sum("salary_units"), F.sum("postings"))


def mean_rating() -> Column:
    """Return the mean employer rating of an aggregated row, or null if no posting has a rating."""
    return mean_of_units(F.col("rating_units"), F.col("rated"))
