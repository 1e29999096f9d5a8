"""Cost-of-living lookups keyed by city. The location tier always comes from the postings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payatlas.functions.money import difference

# Default values for cities with no cost data.
COST_DEFAULTS = {
    "numbeo_index": 20.0,
    "cost_of_living_index": 1.0,
    "estimated_expenses_lpa": 4.0,
}
DEFAULT_EXPENSES = COST_DEFAULTS["estimated_expenses_lpa"]


def join_costs(df: DataFrame, costs: DataFrame, *keys: str) -> DataFrame:
    """Left join the three cost columns on city and any extra `keys`; unmatched rows get nulls."""
    return df.join(costs.select("city", *keys, *COST_DEFAULTS), ["city", *keys], "left")


def fill_cost_defaults(df: DataFrame) -> DataFrame:
    """Fill nulls in the cost columns with `COST_DEFAULTS`."""
    return df.fillna(COST_DEFAULTS)


def with_expenses(
    df: DataFrame, costs: DataFrame, default: float | None = DEFAULT_EXPENSES
) -> DataFrame:
    """Add the annual `expenses` for each row's city, falling back to `default` if missing."""
    expenses = costs.select("city", F.col("estimated_expenses_lpa").alias("expenses"))
    joined = df.join(expenses, "city", "left")
    return joined.select(
        *df.columns, F.coalesce("expenses", F.lit(default)).alias("expenses")
    )


def filter_costs_to_posted_cities(costs: DataFrame, postings: DataFrame) -> DataFrame:
    """Filter costs to the cities that appear in the postings.

    The dashboard reads costs only from the city mart, so it has no cost data for a city that
    appears only after remote jobs are resolved to their employer's location.
    """
    return postings.select("city").distinct().join(costs, "city")


def purchasing_power(salary: Column) -> dict[str, Column]:
    """Return column expressions for disposable income and the purchasing power ratio."""
    return {
        "avg_disposable_income_lpa": difference(
            salary, F.col("estimated_expenses_lpa")
        ),
        "purchasing_power_ratio": F.try_divide(salary, "cost_of_living_index"),
    }
