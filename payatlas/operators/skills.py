"""Skill demand and salary metrics, computed from the output of `mentions.aggregate_mentions`.

Counts are mentions, not distinct postings. Skills are case-sensitive and include the empty string.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.functions.labels import direction
from payatlas.functions.money import (
    rounded_sort_key,
    exact_mean,
    percent_difference,
    round_half_up,
)
from payatlas.operators.filters import join_filter_sets
from payatlas.operators.mentions import MENTION_MEASURES
from payatlas.operators.ranking import add_global_rank, top_k
from payatlas.operators.tallies import mean_salary, sum_columns


def skill_pay(mention_aggregates: DataFrame) -> DataFrame:
    """Return mention count and mean salary, rounded to two decimals, from per-skill aggregates."""
    return mention_aggregates.select(
        "skill",
        F.col("mentions").alias("job_count"),
        round_half_up(mean_salary("mentions")).alias("avg_salary_lpa"),
    )


def rank_by_pay(skill_salaries: DataFrame) -> DataFrame:
    """Rank all rows of `skill_pay` by descending mean salary."""
    return add_global_rank(skill_salaries, [F.desc("avg_salary_lpa"), "skill"])


def premium_over_average(
    mention_aggregates: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return the percent difference between each skill's mean salary and that of all postings."""
    skill_salaries = mention_aggregates.select(
        "skill",
        "mentions",
        mean_salary("mentions").alias("avg_salary"),
        postings.agg(exact_mean("salary_lpa")).scalar().alias("market_salary"),
    )
    premium = percent_difference(F.col("avg_salary"), F.col("market_salary"))
    return skill_salaries.withColumns(
        {"diff_pct": premium, "direction": direction(premium)}
    )


def filtered_skill_stats(
    mention_aggregates: DataFrame, filter_sets: DataFrame
) -> DataFrame:
    """Return mention count and mean salary per filter set and skill.

    Expects mentions aggregated by title, level and mode.
    """
    matched = join_filter_sets(mention_aggregates, filter_sets)
    totals = matched.groupBy("filter_id", "skill").agg(*sum_columns(*MENTION_MEASURES))
    return totals.select(
        "filter_id",
        "skill",
        F.col("mentions").alias("job_count"),
        mean_salary("mentions").alias("avg_salary"),
    )


def top_paying_skills(
    stats: DataFrame, min_mentions: int = 5, k: int = 15
) -> DataFrame:
    """Return the `k` highest-paying skills per filter set with at least `min_mentions` mentions.

    Expects the output of `filtered_skill_stats`.
    """
    eligible = stats.filter(F.col("job_count") >= min_mentions)
    top_skills = top_k(
        eligible,
        ["filter_id"],
        [rounded_sort_key(F.col("avg_salary")).desc(), "skill"],
        k,
    )
    return top_skills.select("filter_id", "rank", "skill", "job_count", "avg_salary")


def top_demand_skills(stats: DataFrame, k: int = 15) -> DataFrame:
    """Return the `k` most mentioned skills per filter set from `filtered_skill_stats`."""
    top_skills = top_k(stats, ["filter_id"], [F.desc("job_count"), "skill"], k)
    return top_skills.select("filter_id", "rank", "skill", "job_count", "avg_salary")
