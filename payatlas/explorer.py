"""Ad hoc market queries for notebooks and interactive front ends.

The predefined queries process all saved filter sets and requests in one batch. An `Explorer` runs
the same operators for a single filter set or request. To explore CSV files or a database, pass it
the `market` of a `DashboardData`.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame

from payatlas.functions.literals import create_single_row_df
from payatlas.market import Market
from payatlas.models.archetypes import archetype_city_stats, city_profiles
from payatlas.operators import economics, estimates, kpis, skills, trends
from payatlas.operators.estimates import Scorer
from payatlas.operators.filters import (
    filter_postings,
    build_filter_set,
    merge_equivalent_titles,
)
from payatlas.operators.recommendations import CityRecommender
from payatlas.operators.selectors import default_title
from payatlas.operators.skill_gaps import RoleSkills
from payatlas.schemas import PROFILE_COLUMNS, table_schema

_ID = 1


@dataclass(frozen=True)
class Explorer:
    """A market view filtered by title, level and work mode. An empty filter matches all values."""

    market: Market
    titles: Sequence[str] = ()
    levels: Sequence[str] = ()
    modes: Sequence[str] = ()

    def kpis(self) -> DataFrame:
        """Return the job count, mean salary and city with the highest disposable income."""
        return kpis.filtered_kpis(self._cities, self._filter).drop("filter_id")

    def city_table(self) -> DataFrame:
        """Return cities ranked by disposable income."""
        table = economics.city_table(economics.geo_economics(self._cities))
        return table.drop("filter_id").orderBy("rank")

    def map_points(self) -> DataFrame:
        """Return coordinates and economic metrics for the cities that can be mapped."""
        geo = economics.geo_economics(self._cities)
        return economics.map_points(geo, self.market.table("city_coordinates")).drop(
            "filter_id"
        )

    def archetypes(self, clusters: DataFrame) -> DataFrame:
        """Return salary and expenses per city, labelled with the archetypes in `clusters`."""
        geo = economics.geo_economics(self._cities)
        return archetype_city_stats(geo, clusters).drop("filter_id")

    def monthly_salaries(self) -> DataFrame:
        """Return the mean salary by month and work mode."""
        monthly_means = trends.monthly_salary_by_mode(self._postings, self._filter)
        return monthly_means.drop("filter_id").orderBy("month", "work_mode")

    def trend(
        self,
        cities: Sequence[str],
        industries: Sequence[str],
        split_by: str = "city",
        grain: str = "M",
    ) -> DataFrame:
        """Return hiring and salary by `city` or `industry`, per month (`M`) or quarter (`Q`)."""
        trend_args = cities, industries, split_by, grain
        series = trends.market_trend(self._postings, self.market.locations, *trend_args)
        return series.orderBy("period", "split_value")

    def top_paying_skills(self) -> DataFrame:
        """Return the highest-paying skills that meet the minimum mention count."""
        return skills.top_paying_skills(self._skills).drop("filter_id").orderBy("rank")

    def top_demand_skills(self) -> DataFrame:
        """Return the most frequently mentioned skills."""
        return skills.top_demand_skills(self._skills).drop("filter_id").orderBy("rank")

    def skill_gaps(self, title: str | None = None) -> DataFrame:
        """Return the core, niche and premium skills for a title (default: the most mentioned).

        The level and work mode filters apply, but the title filter does not.
        """
        if title is None:
            title = default_title(self.market.title_mentions()).first().job_title
        filter_role = partial(
            filter_postings, titles=[title], levels=self.levels, modes=self.modes
        )
        mention_stats = self.market.mention_tallies(filter_role)
        role_skills = RoleSkills.of(
            mention_stats, filter_role(self.market.postings), self._filter
        )
        return role_skills.report().drop("filter_id").orderBy("list_name", "rank")

    def estimate(
        self, scorer: Scorer, city: str, level: str, industry: str, mode: str
    ) -> DataFrame:
        """Predict salary and savings for a profile and compare with the filtered mean salary."""
        profile = dict(zip(PROFILE_COLUMNS, (city, level, industry, mode)))
        request = self._request("salary_profiles", **profile)
        context = self.market.postings, self.market.costs, self._filter
        return estimates.salary_estimates(request, scorer, *context).drop("request_id")

    def recommend(
        self,
        scorer: Scorer,
        clusters: DataFrame,
        target: float,
        industry: str,
        mode: str,
    ) -> DataFrame:
        """Return the top three filtered cities for a target salary, industry and work mode."""
        preferences = {
            "expected_salary": target,
            "industry": industry,
            "work_mode": mode,
        }
        recommender = CityRecommender.of(
            self._postings, self._filter, self.market.costs, scorer
        )
        request = self._request("city_requests", **preferences)
        top_cities = recommender.recommend(request, city_profiles(clusters))
        return top_cities.drop("request_id").orderBy("rank")

    @cached_property
    def _filter(self) -> DataFrame:
        return build_filter_set(
            self.market.spark, self.titles, self.levels, self.modes, _ID
        )

    @cached_property
    def _postings(self) -> DataFrame:
        """The filtered postings. Unlike a filter set join, this allows predicate pushdown."""
        return self._passing(self.market.postings)

    @cached_property
    def _cities(self) -> DataFrame:
        context = self.market.costs, self.market.locations, self._filter
        return economics.filtered_cities(self._postings, *context, self.market.postings)

    @cached_property
    def _skills(self) -> DataFrame:
        mention_stats = self.market.mention_tallies(
            lambda df: merge_equivalent_titles(self._passing(df), self._filter)
        )
        return skills.filtered_skill_stats(mention_stats, self._filter)

    def _passing(self, df: DataFrame) -> DataFrame:
        return filter_postings(df, self.titles, self.levels, self.modes)

    def _request(self, table: str, **fields: str | float) -> DataFrame:
        schema = table_schema(table)
        return create_single_row_df(
            self.market.spark, schema, request_id=_ID, filter_id=_ID, **fields
        )
