"""City recommendation scores, each on a scale of 0 to 100."""

from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from payatlas.functions.money import rounded_sort_key
from payatlas.schemas import REMOTE


class Weights(NamedTuple):
    """The weight of each component of the match score."""

    salary: float
    savings: float
    jobs: float


LOCAL_WEIGHTS = Weights(salary=0.4, savings=0.4, jobs=0.2)
# Remote workers do not depend on local job openings.
REMOTE_WEIGHTS = Weights(salary=0.3, savings=0.7, jobs=0.0)
# Minimum fraction of the target salary that is classified as "slightly below".
NEAR_TARGET = 0.8


def salary_score(predicted: Column, target: Column) -> Column:
    """Return 100 if the target salary is met, otherwise the percentage reached, floored at 0."""
    percent_of_target = F.try_divide(100.0 * predicted, target)
    return F.when(predicted >= target, 100.0).otherwise(
        F.greatest(percent_of_target, F.lit(0.0))
    )


def min_max_score(value: Column, window: WindowSpec) -> Column:
    """Min-max scale a value to 0-100 over `window`, returning 100 if all values are equal."""
    min_val = F.min(value).over(window)
    max_val = F.max(value).over(window)
    return F.coalesce(
        F.try_divide(100.0 * (value - min_val), max_val - min_val), F.lit(100.0)
    )


def match_score(
    salary: Column, savings: Column, jobs: Column, work_mode: Column
) -> Column:
    """Combine the three component scores using the weights for the work mode."""

    def weighted_sum(weights: Weights) -> Column:
        return weights.salary * salary + weights.savings * savings + weights.jobs * jobs

    return F.when(work_mode == REMOTE, weighted_sum(REMOTE_WEIGHTS)).otherwise(
        weighted_sum(LOCAL_WEIGHTS)
    )


def salary_fit(predicted: Column, target: Column) -> Column:
    """Whether pay `meets` the target, is `slightly below` it, or is `lower`."""
    return (
        F.when(predicted >= target, "meets")
        .when(
            rounded_sort_key(predicted) >= rounded_sort_key(NEAR_TARGET * target),
            "slightly below",
        )
        .otherwise("lower")
    )
