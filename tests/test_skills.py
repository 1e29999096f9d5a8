"""Tests for skill mentions, skill gaps and skill sets on small handcrafted inputs."""

import collections
import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from payatlas.operators import selectors, skill_sets
from payatlas.operators.career_moves import career_moves
from payatlas.operators.filters import FILTER_FIELDS, build_filter_set
from payatlas.operators.mentions import (
    mentions_per_title,
    skill_facts,
    aggregate_mentions,
)
from payatlas.operators.skill_gaps import RoleSkills
from payatlas.operators.staging import stage_postings, stage_skills
from payatlas.queries.skills_sql import CAREER_MOVES
from tests.support import assert_matches_sql, postings, collect_sorted


def build_role_skills(raw_df, **filters):
    staged_df = stage_postings(raw_df)
    mentions_df = aggregate_mentions(raw_df, staged_df, *FILTER_FIELDS)
    return RoleSkills.of(
        mentions_df, staged_df, build_filter_set(raw_df.sparkSession, **filters)
    )


def test_staging_trims_only_spaces_and_keeps_empty_tokens(spark):
    skill_lists = ["A,, B\t", "", " ", None]
    raw_df = postings(
        spark, *({"skills_required": skills, "city": None} for skills in skill_lists)
    )
    assert collect_sorted(stage_skills(raw_df)) == [
        (1, ""),
        (1, "A"),
        (1, "B\t"),
        (3, ""),
    ]


def test_rows_with_same_job_id_share_skills(spark):
    raw_df = postings(
        spark,
        {"job_id": 1, "skills_required": "A"},
        {"job_id": 1, "skills_required": None, "salary_lpa": 20.0},
        {"job_id": 1, "skills_required": "B", "salary_lpa": None},
        {"job_id": None, "skills_required": "C"},
    )
    facts_df = skill_facts(raw_df, stage_postings(raw_df))
    assert collect_sorted(facts_df, "skill", "salary_lpa") == [
        ("A", 10),
        ("A", 20),
        ("B", 10),
        ("B", 20),
    ]


def test_skewed_job_id_is_aggregated_without_join_explosion(spark):
    num_rows = 200_000
    raw_df = postings(spark, {}).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(num_rows)))
    )
    raw_df = raw_df.withColumn(
        "skills_required", F.concat(F.lit("A, B"), F.col("copy") % 2)
    )
    mentions_df = aggregate_mentions(raw_df, stage_postings(raw_df))
    half = num_rows**2 // 2
    assert collect_sorted(mentions_df, "skill", "mentions") == [
        ("A", 2 * half),
        ("B0", half),
        ("B1", half),
    ]


def test_job_id_skewed_only_by_null_salary_rows_is_salted(spark, capsys):
    raw_df = postings(spark, {}).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(20_000)))
    )
    raw_df = raw_df.withColumn("salary_lpa", F.when(F.col("copy") <= 2, 10.0))
    mentions_df = aggregate_mentions(raw_df, stage_postings(raw_df))
    mentions_df.explain()
    assert "_salt" in capsys.readouterr().out
    assert collect_sorted(mentions_df, "skill", "mentions") == [("SQL", 40_000)]


def test_career_moves_are_independent_of_block_size(market):
    assert_matches_sql(
        career_moves(market.raw, block_titles=20), CAREER_MOVES, market.folder
    )


def test_skill_gaps_for_single_title(spark):
    raw_df = postings(
        spark,
        {"skills_required": "SQL, Python"},
        {"skills_required": "SQL,SQL, Spark", "salary_lpa": 20.25},
        {"skills_required": "Stats", "salary_lpa": 9.0},
        {"skills_required": ""},
    )
    role_skills = build_role_skills(raw_df, titles=["Some other title"])
    core_skills = collect_sorted(role_skills.core(2), "rank", "skill", "frequency")
    assert core_skills == [(1, "SQL", 75), (2, "Python", 25)]
    assert collect_sorted(role_skills.niche(), "skill") == [("SQL",)]
    premium_skills = [
        skill for _, skill in collect_sorted(role_skills.premium(), "rank", "skill")
    ]
    assert premium_skills == ["Spark", "SQL", "Python", "Stats"]


@pytest.mark.parametrize(
    ("supported", "best"), [("A,B,C,D", "Rare"), ("A,B,C,D,E", "A")]
)
def test_rare_skills_are_premium_only_when_too_few_meet_min_support(
    spark, supported, best
):
    rare_skill_row = {"skills_required": "Rare", "salary_lpa": 99.0}
    raw_df = postings(spark, rare_skill_row, *[{"skills_required": supported}] * 3)
    assert collect_sorted(build_role_skills(raw_df).premium(k=1), "skill") == [(best,)]


def test_default_title_counts_mentions_not_postings(spark):
    raw_df = postings(
        spark, {}, {}, {"job_title": "Engineer", "skills_required": "A,B,C"}
    )
    titles_df = mentions_per_title(raw_df, stage_postings(raw_df))
    assert collect_sorted(selectors.default_title(titles_df)) == [("Engineer", 3)]
    assert collect_sorted(selectors.default_title(titles_df.limit(0))) == [
        (selectors.FALLBACK_TITLE, 0)
    ]


def test_frequent_skill_sets_match_brute_force(spark):
    rng = random.Random(3)
    samples = [
        (rng.choices("ABCDEFGH", k=rng.randrange(12)), rng.random()) for _ in range(300)
    ]
    salaries_by_skill_set = collections.defaultdict(list)
    for skills, salary in samples:
        for size in range(2, 9):
            for subset in itertools.combinations(sorted(set(skills)), size):
                salaries_by_skill_set[",".join(subset)].append(salary)
    expected = [
        (skills, len(salaries), pytest.approx(statistics.mean(salaries)))
        for skills, salaries in sorted(salaries_by_skill_set.items())
        if len(salaries) >= 12
    ]

    def build_skills_string(row_index, skills):
        rare_skills = [
            f"Only {row_index}.{n}" for n in range(50 if row_index % 3 else 0)
        ]
        return ",\t".join([*skills, "", *rare_skills])

    overrides = (
        {
            "skills_required": build_skills_string(row_index, skills),
            "salary_lpa": salary,
        }
        for row_index, (skills, salary) in enumerate(samples)
    )
    actual_df = skill_sets.frequent_skill_sets(
        postings(spark, *overrides), min_support=0.04
    )
    assert max(skills.count(",") for skills, _, _ in expected) >= 4
    assert collect_sorted(actual_df, "skills", "postings", "avg_salary") == expected
