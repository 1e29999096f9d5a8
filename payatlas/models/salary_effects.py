"""Shapley attribution of predicted salaries to city, level, industry and work mode."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payatlas.operators.estimates import Scorer, deduplicate_requests
from payatlas.operators.joins import broadcast_if_small, join_null_safe
from payatlas.schemas import PROFILE_COLUMNS
from payatlas.storage import materialize

EFFECTS = ("city_effect", "level_effect", "industry_effect", "mode_effect")
# Subsets (coalitions) of the profile fields, as bitmasks.
_SUBSETS = range(2 ** len(PROFILE_COLUMNS))


def salary_effects(requests: DataFrame, scorer: Scorer) -> DataFrame:
    """Decompose each request's prediction into a base salary and exact per-field Shapley values.

    The value of a coalition of fields is the prediction with all other fields set to null. Values
    are computed once per distinct profile.
    """
    profiles = materialize(requests.select(*PROFILE_COLUMNS).distinct())
    subsets = profiles.withColumn("subset", F.explode(F.lit(list(_SUBSETS))))
    masked = subsets.select(
        F.struct(*PROFILE_COLUMNS).alias("profile"),
        "subset",
        *(
            F.when(F.col("subset").bitwiseAND(1 << bit) > 0, F.col(field)).alias(field)
            for bit, field in enumerate(PROFILE_COLUMNS)
        ),
    )
    pivoted = (
        scorer(masked)
        .groupBy("profile")
        .agg(
            *(_coalition_value(subset).alias(f"worth_{subset}") for subset in _SUBSETS)
        )
    )
    coalition_values = [F.col(f"worth_{subset}") for subset in _SUBSETS]
    effects = pivoted.select(
        "profile.*",
        coalition_values[0].alias("base_salary"),
        *(
            _shapley_value(coalition_values, 1 << bit).alias(name)
            for bit, name in enumerate(EFFECTS)
        ),
        coalition_values[-1].alias("predicted_salary"),
    )
    unique_requests = deduplicate_requests(requests, *PROFILE_COLUMNS)
    return join_null_safe(
        unique_requests, broadcast_if_small(effects), PROFILE_COLUMNS
    ).drop(*PROFILE_COLUMNS)


def _coalition_value(subset: int) -> Column:
    return F.max(F.when(F.col("subset") == subset, F.col("predicted_salary")))


def _shapley_value(coalition_values: list[Column], field_mask: int) -> Column:
    """Return a field's marginal contribution, averaged over all orderings of the fields."""
    num_fields = len(PROFILE_COLUMNS)
    return sum(
        (coalition_values[subset | field_mask] - coalition_values[subset])
        / (num_fields * math.comb(num_fields - 1, subset.bit_count()))
        for subset in _SUBSETS
        if not subset & field_mask
    )
