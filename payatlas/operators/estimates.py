"""Score salary requests: predicted salary, difference from the market average, and savings."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.functions.labels import direction, money_label, percent_label
from payatlas.functions.money import difference, percent_difference, round_half_up
from payatlas.operators.costs import (
    fill_cost_defaults,
    join_costs,
    filter_costs_to_posted_cities,
    with_expenses,
)
from payatlas.operators.filters import aggregate_by_filter
from payatlas.operators.joins import broadcast_if_small
from payatlas.operators.tallies import (
    mean_salary,
    pooled_mean_salary,
    aggregate_postings,
)
from payatlas.schemas import PROFILE_COLUMNS

# Adds a non-null `predicted_salary` to a DataFrame containing `PROFILE_COLUMNS`.
Scorer = Callable[[DataFrame], DataFrame]


def group_mean_scorer(postings: DataFrame) -> Scorer:
    """Build a baseline scorer that predicts the mean salary of postings with the same profile.

    Unseen profiles and profiles with a null field fall back to the global mean.
    """
    profiles = broadcast_if_small(
        aggregate_postings(postings, *PROFILE_COLUMNS).select(
            *PROFILE_COLUMNS, "postings", "salary_units"
        )
    )
    means = profiles.select(*PROFILE_COLUMNS, mean_salary().alias("predicted_salary"))
    prediction = F.coalesce(
        "predicted_salary", profiles.agg(pooled_mean_salary()).scalar()
    )

    def score(df: DataFrame) -> DataFrame:
        joined = df.join(means, list(PROFILE_COLUMNS), "left")
        return joined.select(*df.columns, prediction.alias("predicted_salary"))

    return score


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Select distinct `request_id` and `columns`, assuming repeated IDs are identical retries."""
    return requests.select("request_id", *columns).distinct()


def salary_estimates(
    requests: DataFrame,
    scorer: Scorer,
    postings: DataFrame,
    costs: DataFrame,
    filter_sets: DataFrame,
) -> DataFrame:
    """Compute the predicted salary, market comparison and savings for each request.

    A request's filter set affects only the average it is compared with. If the filter set is
    unknown or matches no postings, the global average is used.
    """
    aggregates = aggregate_by_filter(postings, filter_sets, unfiltered=True)
    averages = broadcast_if_small(
        aggregates.select("filter_id", mean_salary().alias("average"))
    )
    global_average = (
        averages.filter(F.col("filter_id").isNull()).select("average").scalar()
    )

    scored = scorer(deduplicate_requests(requests, *PROFILE_COLUMNS, "filter_id"))
    posted_city_costs = broadcast_if_small(
        filter_costs_to_posted_cities(costs, postings)
    )
    enriched = (
        fill_cost_defaults(join_costs(scored, posted_city_costs))
        .join(averages, "filter_id", "left")
        .withColumn("average_salary", F.coalesce("average", global_average))
    )
    diff_pct = percent_difference(F.col("predicted_salary"), F.col("average_salary"))
    savings = difference(F.col("predicted_salary"), F.col("estimated_expenses_lpa"))
    return enriched.select(
        "request_id",
        "predicted_salary",
        "average_salary",
        diff_pct.alias("diff_pct"),
        direction(diff_pct).alias("direction"),
        F.col("estimated_expenses_lpa").alias("expenses"),
        "numbeo_index",
        savings.alias("savings"),
        (savings > 0).alias("has_savings"),
    )


def format_estimate_cards(estimates: DataFrame) -> DataFrame:
    """Format the output of `salary_estimates` as display labels."""
    comparison = F.concat(
        percent_label(F.col("diff_pct")),
        F.format_string(" %s the average of ", "direction"),
        money_label(F.col("average_salary")),
    )
    return estimates.select(
        "request_id",
        money_label(F.col("predicted_salary")).alias("salary_label"),
        comparison.alias("comparison_label"),
        money_label(F.col("expenses")).alias("expenses_label"),
        F.format_string("%.1f", round_half_up(F.col("numbeo_index"), 1)).alias(
            "price_index_label"
        ),
        money_label(F.col("savings")).alias("savings_label"),
        "has_savings",
    )


def estimate_missing_salaries(
    raw: DataFrame, scorer: Scorer, costs: DataFrame
) -> DataFrame:
    """Predict salary and savings for raw postings that have a city but no salary."""
    missing_salary = raw.filter(
        F.col("salary_lpa").isNull() & F.col("city").isNotNull()
    )
    with_costs = with_expenses(
        scorer(missing_salary.select("job_id", *PROFILE_COLUMNS)), costs
    )
    return with_costs.withColumn(
        "savings", F.col("predicted_salary") - F.col("expenses")
    )
