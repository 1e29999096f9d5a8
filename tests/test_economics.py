"""Test city economics against hand-calculated results for nine postings."""

import pytest
from pyspark.sql import functions as F

from payatlas.models.archetypes import median_split_archetypes
from payatlas.operators import economics, insights, kpis
from payatlas.operators.filters import build_filter_set
from payatlas.operators.locations import EmployerLocations, resolve_remote_cities
from payatlas.operators.staging import stage_postings
from tests.support import postings, collect_sorted, table

_COLUMNS = ("company", "city", "location_tier", "salary_lpa", "company_rating")
_SAMPLE_POSTINGS = [
    ("Acme", "Alpha", "Tier 1", 10.0, 4.0),
    ("Bolt", "Alpha", "Tier 1", 20.25, 3.0),
    ("Bolt", "Beta", "Tier 2", 24.0, None),
    (" Bolt ", "Remote", "Remote", 12.0, 5.0),
    ("Acme", "Remote", "Remote", 30.0, 4.0),
    (None, "Remote", "Remote", 9.0, 3.0),
    ("Acme", "Delta", "Tier 2", 8.0, 2.5),
    ("Acme", "Alpha", "Tier 1", None, 4.0),
    ("Acme", None, "Tier 1", 50.0, 4.0),
]


@pytest.fixture(scope="module")
def staged(spark):
    return stage_postings(
        postings(spark, *(dict(zip(_COLUMNS, row)) for row in _SAMPLE_POSTINGS))
    )


@pytest.fixture(scope="module")
def costs(spark):
    return table(
        spark,
        "city_costs",
        ("Alpha", "Tier 2", 25.0, 1.25, 6.0),
        ("Beta", "Tier 2", 16.0, 0.8, 3.0),
        ("Gamma", "Tier 2", 18.0, 0.9, 3.5),
        ("Remote", "Remote", 10.0, 0.5, 2.0),
    )


@pytest.fixture(scope="module")
def locations(spark):
    headquarters = table(spark, "company_headquarters", ("Bolt", "Beta"))
    fallbacks = table(spark, "fallback_cities", *enumerate(["Alpha", "Beta", "Gamma"]))
    return EmployerLocations(headquarters, fallbacks, slots=3, default_slot=0)


def test_mart_derives_income_from_the_rounded_salary(staged, costs):
    assert collect_sorted(economics.city_economics(staged, costs)) == [
        ("Alpha", "Tier 1", 2, 15.13, 25.0, 1.25, 6.0, 9.13, 12.10, 3.5),
        ("Beta", "Tier 2", 1, 24.0, 16.0, 0.8, 3.0, 21.0, 30.0, None),
        ("Delta", "Tier 2", 1, 8.0, None, None, None, None, None, 2.5),
        ("Remote", "Remote", 3, 17.0, 10.0, 0.5, 2.0, 15.0, 34.0, 4.0),
    ]


def test_remote_jobs_resolve_to_headquarters_fallback_or_default(staged, locations):
    remote = resolve_remote_cities(staged, locations).filter("posted_city = 'Remote'")
    assert collect_sorted(remote, "company", "city", "resolved_by") == [
        (None, "Alpha", "default"),
        (" Bolt ", "Beta", "headquarters"),
        ("Acme", "Gamma", "fallback"),
    ]


def test_remote_city_resolution_handles_skewed_employer_keys(staged, locations):
    copies = F.when(F.col("company") == "Acme", 1).otherwise(200_000)
    remote = staged.filter("city = 'Remote'").select(
        "*", F.explode(F.sequence(F.lit(1), copies))
    )
    resolved = (
        resolve_remote_cities(remote, locations).groupBy("city", "resolved_by").count()
    )
    assert collect_sorted(resolved) == [
        ("Alpha", "default", 200_000),
        ("Beta", "headquarters", 200_000),
        ("Gamma", "fallback", 1),
    ]


def test_city_table_rounds_half_even_and_imputes_costs_for_cities_without_postings(
    spark, staged, costs, locations
):
    cities = economics.filtered_cities(
        staged, costs, locations, build_filter_set(spark)
    )
    result = economics.city_table(economics.geo_economics(cities), page_size=4)
    columns = (
        "rank",
        "page",
        "city",
        "tier",
        "salary",
        "disposable_income",
        "income_band",
    )
    assert collect_sorted(result, *columns) == [
        (1, 1, "Gamma", "Remote", 30.0, 26.0, "high"),
        (2, 1, "Beta", "Tier 2", 24.0, 21.0, "high"),
        (3, 1, "Alpha", "Tier 1", 15.12, 9.12, "low"),
        (4, 1, "Beta", "Remote", 12.0, 9.0, "low"),
        (5, 2, "Delta", "Tier 2", 8.0, 4.0, "low"),
        (6, 2, "Alpha", "Remote", 9.0, 3.0, "low"),
    ]


def test_overall_and_filtered_kpis(spark, staged, costs, locations):
    mean = pytest.approx(113.25 / 7)
    assert collect_sorted(kpis.overall_kpis(staged, costs)) == [
        (7, mean, "Beta", 21.0, "7", "16.18 LPA")
    ]

    filter_sets = build_filter_set(spark).union(
        build_filter_set(spark, titles=["Nobody"], filter_id=2)
    )
    filtered = kpis.filtered_kpis(
        economics.filtered_cities(staged, costs, locations, filter_sets), filter_sets
    )
    assert collect_sorted(filtered) == [
        (1, 7, mean, "Gamma", 26.0),
        (2, 0, 0.0, "N/A", 0.0),
    ]


def test_overall_kpis_with_empty_postings_or_costs(staged, costs):
    without_postings = kpis.overall_kpis(staged.limit(0), costs)
    assert collect_sorted(without_postings) == [(0, 0.0, "N/A", 0.0, "0", "0.00 LPA")]
    without_costs = kpis.overall_kpis(staged, costs.limit(0))
    assert collect_sorted(without_costs, "top_city", "top_income_lpa") == [
        ("Alpha", None)
    ]


def test_hidden_gems_require_income_strictly_above_median(staged, costs):
    archetypes = median_split_archetypes(
        economics.unrounded_city_economics(staged, costs)
    )
    assert collect_sorted(archetypes.filter("cluster_id = 0"), "city") == [("Beta",)]


def test_null_incomes_sort_last_in_hidden_gems_and_value_traps(staged, costs):
    mart = economics.city_economics(staged, costs)
    gems = insights.hidden_gems(mart).collect()
    traps = insights.value_traps(mart).collect()
    assert [row.city for row in gems] == ["Beta", "Remote", "Alpha", "Delta"]
    assert [row.city for row in traps] == ["Alpha", "Remote", "Beta", "Delta"]


def test_mart_prunes_columns_and_pushes_down_filters(market, capsys):
    economics.city_economics(market.postings, market.costs).explain("formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(salary_lpa), IsNotNull(city)]" in plan
    assert "skills_required" not in plan and "job_title" not in plan
    assert plan.count("hashpartitioning") == 1
