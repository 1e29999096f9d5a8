"""Sketches and samples stay within their error bounds of the exact results."""

import numpy as np
import pytest

from payatlas.market import Market
from payatlas.operators import approximate
from payatlas.queries import previews
from payatlas.queries.shared_sql import (
    POSTING_SKILL_MENTIONS,
    POSTINGS,
    QUARTER,
    strip_whitespace,
)
from tests.support import data_folder, connect_duckdb, postings, collect_sorted, table


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.1")


@pytest.fixture(scope="module")
def exact(folder):
    with connect_duckdb(folder) as connection:
        yield lambda statement: connection.sql(statement).fetchall()


def test_approx_quantiles_are_within_rank_error(spark, folder, exact):
    groups = exact(
        f"SELECT city, experience_level, list(salary_lpa) FROM {POSTINGS} GROUP BY ALL"
    )
    salaries_by_group = {
        (city, level): np.sort(salaries) for city, level, salaries in groups
    }
    estimates = previews.approx_salary_quantiles(spark, folder).collect()
    assert len(estimates) == len(salaries_by_group)
    for row in estimates:
        salaries = salaries_by_group[row.city, row.experience_level]
        assert row.postings == len(salaries)
        assert row.median_disposable == (row.expenses and row.p50 - row.expenses)
        for percentile in approximate.PERCENTILES:
            ranks = np.flatnonzero(salaries == row[f"p{percentile}"]) + 1
            assert (
                np.abs(ranks - len(salaries) * percentile / 100).min()
                <= 0.002 * len(salaries) + 1
            )


def test_small_groups_get_exact_quantiles_and_unknown_expenses_stay_null(spark):
    salary_rows = [{"salary_lpa": float(salary)} for salary in range(-1, 19)]
    postings_df = postings(
        spark, *salary_rows, {"city": "alpha", "experience_level": None}
    )
    costs_df = table(
        spark, "city_costs", {"city": "Alpha", "estimated_expenses_lpa": 6.0}
    )
    assert collect_sorted(approximate.salary_quantiles(postings_df, costs_df)) == [
        ("Alpha", "Junior", 20, 3, 8, 13, 16, 6, 2),
        ("alpha", None, 1, 10, 10, 10, 10, None, None),
    ]


def test_approx_distinct_counts_are_within_tolerance_per_quarter_and_rollup(
    spark, folder, exact
):
    exact_counts = exact(f"""
        SELECT city, coalesce(period, 'all'), count(*),
               count(DISTINCT nullif({strip_whitespace("company")}, '')), count(DISTINCT job_id)
        FROM (SELECT *, {QUARTER} AS period FROM {POSTINGS}) WHERE period IS NOT NULL
        GROUP BY city, ROLLUP (period)
    """)
    estimates = collect_sorted(previews.approx_distinct_employers(spark, folder))
    for estimate, expected in zip(estimates, sorted(exact_counts), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.04, abs=1)


def test_distinct_counts_exclude_blank_employers_and_null_ids(spark):
    postings_df = postings(spark, {"company": "\t", "job_id": None})
    counts = collect_sorted(approximate.distinct_employers(postings_df))
    assert counts == [("Alpha", "2024Q1", 1, 0, 0), ("Alpha", "all", 1, 0, 0)]


@pytest.mark.parametrize(("share", "slack"), [(0.005, 0.001), (0.025, 0.02)])
def test_dominant_skills_are_found_even_when_sketch_overflows(
    spark, folder, exact, share, slack
):
    mentions = dict(
        exact(f"SELECT skill, count(*) FROM {POSTING_SKILL_MENTIONS} GROUP BY skill")
    )
    total = sum(mentions.values())
    actual = approximate.dominant_skills(
        Market(spark, folder).raw, share, slack
    ).collect()
    assert {row.skill for row in actual} >= {
        s for s, n in mentions.items() if n >= share * total
    }
    for skill, estimate, total_mentions in actual:
        assert total_mentions == total
        assert mentions[skill] >= (share - slack) * total
        assert estimate == pytest.approx(mentions[skill], abs=slack / 2 * total)


def test_dominant_skills_include_empty_skill_despite_long_tail(spark):
    skill_lists = (
        ",".join(["", "\t\U0001f680", *(f"{i}.{n}" for n in range(98))])
        for i in range(300)
    )
    postings_df = postings(
        spark, *({"skills_required": skills} for skills in skill_lists)
    )
    actual = collect_sorted(approximate.dominant_skills(postings_df))
    assert actual == [
        (skill, pytest.approx(300, abs=15), 30_000) for skill in ("", "\U0001f680")
    ]


def test_dominant_skills_are_empty_without_mentions(spark):
    assert approximate.dominant_skills(
        postings(spark, {"skills_required": None})
    ).isEmpty()


def test_sampled_means_are_within_four_standard_errors(spark, folder, exact):
    city_stats = exact(f"""
        SELECT city, count(*), avg(salary_lpa), stddev_pop(salary_lpa) FROM {POSTINGS} GROUP BY city
    """)
    estimates = sorted(previews.sampled_city_salaries(spark, folder).collect())
    for row, (city, size, mean, stddev) in zip(
        estimates, sorted(city_stats), strict=True
    ):
        assert (row.city, row.postings, row.sample_size) == (city, size, min(size, 500))
        tolerance = 4 * stddev / 500**0.5 if size > 500 else 1e-9
        assert row.estimated_salary == pytest.approx(mean, abs=tolerance)


def test_duplicate_postings_are_sampled_independently(spark):
    duplicates_df = postings(spark, *[{"job_id": 1}, {"job_id": 2}] * 2000)
    counts_df = (
        approximate.sample_per_city(duplicates_df, size=200).groupBy("job_id").count()
    )
    assert [count for _, count in collect_sorted(counts_df)] == pytest.approx(
        [100, 100], abs=30
    )
