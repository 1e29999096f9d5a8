"""Tests for city recommendations on a dataset small enough to score by hand."""

import pytest
from pyspark.sql import functions as F

from payatlas.operators.recommendations import CityRecommender
from payatlas.storage import materialize
from tests.support import make_df, postings, collect_sorted, table

HYBRID, REMOTE, ONE_CITY, ONLY_REMOTE_POSTINGS = range(4)


def pay_by_city(rows):
    salary_col = F.expr("map('X', 22d, 'Y', 18d, 'Z', 15d, 'Remote', 20d)[city]")
    return rows.withColumn("predicted_salary", salary_col)


@pytest.fixture(scope="module")
def answers(spark):
    postings_df = postings(
        spark,
        *[{"city": "X"}] * 3,
        {"city": "Y", "experience_level": None},
        {"city": "Z", "industry": "Banking", "job_title": "Teller"},
        {"city": "Remote", "job_title": "Nomad"},
    )
    expenses = {"X": 6.0, "Y": 3.0, "Z": 3.0}
    costs_df = table(
        spark, "city_costs", *((c, None, None, None, e) for c, e in expenses.items())
    )
    filter_sets_df = table(spark, "filter_sets", (1, ["Teller"]), (2, ["Nomad"]))
    requests_df = table(
        spark,
        "city_requests",
        *[(HYBRID, 20.0, "Retail", "Hybrid", None)] * 2,
        (REMOTE, 20.0, "Retail", "Remote", 404),
        (ONE_CITY, 20.0, None, None, 1),
        (ONLY_REMOTE_POSTINGS, 20.0, "Retail", "Hybrid", 2),
    )
    recommender = CityRecommender.of(postings_df, filter_sets_df, costs_df, pay_by_city)
    profile = ("X", "Tier 1", "Metro Wealth Hubs")
    profiles_df = make_df(
        spark, "city string, location_tier string, archetype string", [profile]
    )
    recommendations_df = materialize(recommender.recommend(requests_df, profiles_df))
    return lambda request_id: recommendations_df.filter(
        F.col("request_id") == request_id
    )


def test_hybrid_request_scores(answers):
    score_cols = ("salary_score", "savings_score", "jobs_score", "match_score")
    assert collect_sorted(
        answers(HYBRID), "rank", "city", "tier", *score_cols, "salary_fit"
    ) == [
        (1, "X", "Tier 1", 100, 100, 100, 100, "meets"),
        (2, "Y", "Tier 2", 90, 75, 50, 76, "slightly below"),
        (3, "Z", "Tier 2", 75, 0, 0, 30, "lower"),
    ]


def test_remote_request_uses_same_salary_and_ranks_cheapest_cities_first(answers):
    ranked = collect_sorted(
        answers(REMOTE), "rank", "city", "predicted_salary", "match_score"
    )
    assert ranked == [(1, "Y", 20, 100), (2, "Z", 20, 100), (3, "X", 20, 30)]


def test_single_candidate_gets_max_relative_scores_and_no_candidates_returns_empty(
    answers,
):
    actual = collect_sorted(
        answers(ONE_CITY), "city", "jobs_count", "savings_score", "jobs_score"
    )
    assert actual == [("Z", 0, 100, 100)]
    assert answers(ONLY_REMOTE_POSTINGS).isEmpty()


def test_verdict_text_for_hybrid_and_remote_requests(answers):
    hybrid, remote = (
        answers(request_id).filter("rank = 1").first()
        for request_id in (HYBRID, REMOTE)
    )
    assert hybrid.verdict == (
        "X (Metro Wealth Hubs): pay of 22.00 LPA less expenses of 6.00 LPA leaves savings of "
        "16.00 LPA; salary fit is 'meets' for a target of 20.00 LPA, with 3 hybrid openings."
    )
    assert remote.verdict == (
        "Y (Budget Growth Zones): pay of 20.00 LPA less expenses of 3.00 LPA leaves savings of "
        "17.00 LPA when working remotely."
    )
