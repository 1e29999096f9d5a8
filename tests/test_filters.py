"""Test the equivalence of list-based and table-based filters and the handling of empty lists."""

import pytest

from payatlas.operators.filters import (
    filter_markets,
    filter_postings,
    build_filter_set,
    join_filter_sets,
)
from payatlas.operators.trends import market_trend, market_trends
from tests.support import assert_same_rows, postings, collect_sorted, table


@pytest.fixture(scope="module")
def rows(spark):
    return postings(
        spark,
        {},
        {"job_title": None},
        {"job_title": "analyst", "experience_level": "Senior"},
        {"job_title": "*", "work_mode": None, "city": "Beta"},
    )


@pytest.mark.parametrize(
    ("selection", "passing"),
    [
        ({}, [1, 2, 3, 4]),
        ({"titles": [], "levels": [], "modes": []}, [1, 2, 3, 4]),
        ({"titles": ["Analyst", "Analyst"]}, [1]),
        ({"titles": ["*"]}, [4]),
        ({"titles": [None]}, []),
        ({"levels": ["Junior"], "modes": ["Hybrid"]}, [1, 2]),
    ],
)
def test_list_and_table_filters_select_same_rows(spark, rows, selection, passing):
    expected = [(job_id,) for job_id in passing]
    assert collect_sorted(filter_postings(rows, **selection), "job_id") == expected
    assert (
        collect_sorted(
            join_filter_sets(rows, build_filter_set(spark, **selection)), "job_id"
        )
        == expected
    )


def test_filter_markets_requires_cities_and_industries(rows):
    assert collect_sorted(filter_markets(rows, ["Beta"], ["Retail"]), "job_id") == [
        (4,)
    ]
    assert filter_markets(rows, [], ["Retail"]).isEmpty()
    assert filter_markets(rows, ["Beta"], None).isEmpty()


def test_ad_hoc_trend_matches_saved_view(market):
    view = (["Alpha", "Vrilulorn"], ["Retail", "Business Software"], "industry", "Q")
    views = table(market.spark, "trend_views", (1, None, *view))
    expected = market_trends(
        market.postings, market.locations, views, market.filter_sets
    )
    assert not expected.isEmpty()
    assert_same_rows(
        market_trend(market.postings, market.locations, *view), expected.drop("view_id")
    )
