"""Top-k rankings of cities by disposable income and skills by salary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payatlas.operators.ranking import top_k
from payatlas.schemas import CITY_KEY

_INCOME_COLUMN = "avg_disposable_income_lpa"
_COLUMN_RENAMES = {"city": "name", "skill": "name", "total_jobs": "job_count"}


def hidden_gems(mart: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` mart rows with the highest disposable income."""
    return mart.orderBy(
        F.desc_nulls_last(_INCOME_COLUMN), *map(F.asc_nulls_last, CITY_KEY)
    ).limit(k)


def value_traps(mart: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` mart rows with the lowest disposable income."""
    return mart.orderBy(
        F.asc_nulls_last(_INCOME_COLUMN), *map(F.asc_nulls_last, CITY_KEY)
    ).limit(k)


def best_paid_skills(skill_pay: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` rows of `skills.skill_pay` by mean salary, regardless of mention count."""
    return skill_pay.orderBy(F.desc("avg_salary_lpa"), "skill").limit(k)


def market_insights(mart: DataFrame, skill_pay: DataFrame, k: int = 5) -> DataFrame:
    """Union the three rankings, each identified by `list_name` and ranked from 1."""

    def label_ranking(name: str, df: DataFrame, sort_key: Column) -> DataFrame:
        renamed = df.withColumnsRenamed(_COLUMN_RENAMES)
        return renamed.withColumns({"list_name": F.lit(name), "order_value": sort_key})

    top_cities = label_ranking(
        "hidden_gems", hidden_gems(mart, k), -F.col(_INCOME_COLUMN)
    )
    bottom_cities = label_ranking(
        "value_traps", value_traps(mart, k), F.col(_INCOME_COLUMN)
    )
    top_skills = label_ranking(
        "top_skills", best_paid_skills(skill_pay, k), -F.col("avg_salary_lpa")
    )
    combined = top_cities.unionByName(bottom_cities).unionByName(
        top_skills, allowMissingColumns=True
    )
    order_by = [
        F.asc_nulls_last(name) for name in ("order_value", "name", "location_tier")
    ]
    return top_k(combined, ["list_name"], order_by, k).select(
        "list_name",
        "rank",
        "name",
        "location_tier",
        "job_count",
        "avg_salary_lpa",
        "estimated_expenses_lpa",
        _INCOME_COLUMN,
    )
