"""Tests for the stored output and idempotency of the refresh, analysis and dashboard jobs."""

import pytest

from payatlas.explorer import Explorer
from payatlas.models.archetypes import ARCHETYPES
from payatlas.operators.staging import stage_skills
from payatlas.plans import analysis, application, dashboard
from payatlas.queries.cities_sql import MARKET_INSIGHTS
from payatlas.sources import tables
from payatlas.sources.warehouse import TableFolder, Warehouse
from tests.support import collect_sorted, write_export

CITIES = ("Alpha", "Beta", "Gamma", "Delta")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "the team's warehouse"))


@pytest.fixture
def files(tmp_path):
    """Write a CSV export (one posting per city plus a malformed row) and a city costs CSV."""
    overrides = [
        {"city": city, "salary_lpa": 10.0 + i} for i, city in enumerate(CITIES)
    ]
    write_export(tmp_path / "export.csv", *overrides, {"salary_lpa": "negotiable"})
    header = (
        "city,location_tier,numbeo_index,cost_of_living_index,estimated_expenses_lpa"
    )
    (tmp_path / "costs.csv").write_text(
        "\n".join([header, *(f"{c},,20,1,4" for c in CITIES)])
    )
    return str(tmp_path / "export.csv"), str(tmp_path / "costs.csv")


def test_store_without_views_supports_load_analysis_and_explorer(
    market, files, tmp_path
):
    store = TableFolder(market.spark, str(tmp_path / "tables"))
    dashboard_df = application.exports_to_dashboard(store, *files, market.folder)
    assert set(collect_sorted(dashboard_df, "archetype", "source")) == {
        (name, "tables") for name in ARCHETYPES
    }
    explorer = Explorer(
        dashboard.DashboardData.from_tables(store).market(market.folder)
    )
    assert collect_sorted(explorer.kpis()) == [(4, 11.5, "Delta", 9.0)]
    assert collect_sorted(explorer.top_demand_skills()) == [(1, "SQL", 4, 11.5)]
