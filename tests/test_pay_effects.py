"""Test jointly estimated pay effects against the closed-form ridge regression solution."""

import numpy as np
import pytest

from payatlas.models.pay_effects import pay_effects
from payatlas.schemas import PROFILE_COLUMNS
from tests.support import postings


def compute_exact_effects(raw_df):
    rows = raw_df.filter("city IS NOT NULL AND salary_lpa > 0").collect()
    indices_by_term = {}
    for i, row in enumerate(rows):
        skills = {skill.strip() for skill in (row.skills_required or "").split(",")} - {
            ""
        }
        fields = [
            (name, row[name])
            for name in ("job_title", *PROFILE_COLUMNS)
            if row[name] is not None
        ]
        for term in fields + [("skill", skill) for skill in skills]:
            indices_by_term.setdefault(term, []).append(i)
    indices_by_term = {
        term: indices for term, indices in indices_by_term.items() if len(indices) >= 5
    }
    design = np.zeros((len(rows), len(indices_by_term)))
    for column, indices in enumerate(indices_by_term.values()):
        design[indices, column] = 1
    log_salary = np.log([row.salary_lpa for row in rows])
    gram = design.T @ design + np.eye(len(indices_by_term))
    effects = np.linalg.solve(gram, design.T @ (log_salary - log_salary.mean()))
    return {
        (*term, len(indices)): effect
        for (term, indices), effect in zip(indices_by_term.items(), effects)
    }


def assert_effects_match_exact(raw_df):
    actual = pay_effects(raw_df).collect()
    assert {row[:3]: row.effect for row in actual} == pytest.approx(
        compute_exact_effects(raw_df), abs=2e-4
    )
    assert all(
        row.premium_pct == pytest.approx(100 * np.expm1(row.effect)) for row in actual
    )


def test_effects_match_closed_form_solution(market):
    assert_effects_match_exact(market.raw)


def test_estimates_effects_for_terms_present_in_every_posting(spark):
    high_paying = {"skills_required": "SQL,a=b", "salary_lpa": 40}
    assert_effects_match_exact(postings(spark, *[{}] * 9, *[high_paying] * 5))


@pytest.mark.parametrize("count", [0, 5])
def test_effects_are_zero_without_salary_variance(spark, count):
    assert {
        row.effect for row in pay_effects(postings(spark, *[{}] * count)).collect()
    } <= {0}
