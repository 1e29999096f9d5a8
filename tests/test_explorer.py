"""Test that ad hoc Explorer queries match the equivalent saved filter set or request."""

import pytest

from payatlas.explorer import Explorer
from payatlas.operators.estimates import group_mean_scorer
from payatlas.queries import (
    cities_sql,
    recommendations_sql,
    salaries_sql,
    skills_sql,
    trends_sql,
)
from payatlas.queries.archetypes import median_split_archetypes
from payatlas.schemas import PROFILE_COLUMNS
from tests.support import assert_matches_sql, collect_sorted

SAVED_FILTER_PREDICATE = "filter_id = 9"


@pytest.fixture(scope="module")
def explorer(market):
    filter_set = market.filter_sets.filter(SAVED_FILTER_PREDICATE).first()
    assert filter_set.titles and filter_set.levels and filter_set.modes
    return Explorer(market, filter_set.titles, filter_set.levels, filter_set.modes)


def build_request_query(request, statement):
    return f"SELECT * EXCLUDE (request_id) FROM ({statement}) WHERE request_id = {request[0]}"


@pytest.mark.parametrize(
    ("view", "statement"),
    [
        pytest.param(Explorer.kpis, cities_sql.FILTERED_KPIS, id="kpis"),
        pytest.param(Explorer.city_table, cities_sql.CITY_TABLE, id="cities"),
        pytest.param(Explorer.map_points, cities_sql.GEO_MAP_POINTS, id="map"),
        pytest.param(
            Explorer.monthly_salaries, trends_sql.MONTHLY_SALARY_BY_MODE, id="months"
        ),
        pytest.param(
            Explorer.top_paying_skills, skills_sql.TOP_PAYING_SKILLS, id="pay"
        ),
        pytest.param(
            Explorer.top_demand_skills, skills_sql.TOP_DEMAND_SKILLS, id="demand"
        ),
    ],
)
def test_view_matches_reference_sql(market, explorer, view, statement):
    expected = f"SELECT * EXCLUDE (filter_id) FROM ({statement}) WHERE {SAVED_FILTER_PREDICATE}"
    assert_matches_sql(view(explorer), expected, market.folder)


def test_city_table_pushes_filters_down_to_scans(explorer, capsys):
    explorer.city_table().explain("formatted")
    assert capsys.readouterr().out.count("In(job_title") == 2


def test_archetypes_match_stored_clusters(explorer, clusters):
    labelled = set(
        collect_sorted(explorer.archetypes(clusters).dropna(), "city", "archetype")
    )
    assert labelled and labelled <= set(collect_sorted(clusters, "city", "archetype"))


def test_estimate_matches_reference_sql(market, explorer):
    request = market.table("salary_profiles").filter(SAVED_FILTER_PREDICATE).first()
    actual = explorer.estimate(
        group_mean_scorer(market.postings), *(request[f] for f in PROFILE_COLUMNS)
    )
    expected = build_request_query(request, salaries_sql.SALARY_ESTIMATES_GROUP_MEAN)
    assert_matches_sql(actual, expected, market.folder)


def test_recommend_matches_reference_sql(market, explorer):
    request = market.table("city_requests").filter(SAVED_FILTER_PREDICATE).first()
    preferences = request.expected_salary, request.industry, request.work_mode
    archetypes = median_split_archetypes(market.spark, market.folder)
    actual = explorer.recommend(
        group_mean_scorer(market.postings), archetypes, *preferences
    ).drop("verdict")
    expected = build_request_query(
        request, recommendations_sql.RECOMMEND_CITIES_GROUP_MEAN
    )
    assert_matches_sql(actual, expected, market.folder)
