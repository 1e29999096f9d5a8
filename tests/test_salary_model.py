"""Tests for the salary model: accuracy, reproducibility, persistence and prediction breakdown."""

import itertools

import numpy as np
import pytest
from payatlas.models.vocabulary import PayRanking
from payatlas.operators.estimates import salary_estimates
from payatlas.operators.tallies import aggregate_postings
from payatlas.schemas import PROFILE_COLUMNS
from tests.support import postings, table


def create_salary_requests(spark, profiles):
    return table(
        spark, "salary_profiles", *((i, *row) for i, row in enumerate(profiles))
    )


def test_categories_are_ranked_by_salary_with_unknowns_at_the_mean(spark):
    df = postings(
        spark, {"industry": None, "city": "", "salary_lpa": 30.0}, {"industry": None}
    )
    ranking = PayRanking.learn(aggregate_postings(df, *PROFILE_COLUMNS)).values
    assert (ranking["city"], ranking["industry"]) == (["Alpha", None, ""], [None])
