"""Load the dashboard's three base datasets and write a snapshot for all saved filter sets."""

import functools
import logging
import os
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payatlas.functions.money import exact_mean, to_units
from payatlas.market import Market
from payatlas.models.archetypes import city_profiles, median_split_archetypes
from payatlas.operators import economics, kpis, skills, trends
from payatlas.operators.filters import FILTER_FIELDS
from payatlas.operators.joins import broadcast_if_small
from payatlas.operators.mentions import skill_facts, skill_facts_by_row
from payatlas.operators.skill_gaps import RoleSkills
from payatlas.operators.staging import stage_postings
from payatlas.plans.concurrency import run_concurrently
from payatlas.plans.refresh import open_tables
from payatlas.sources.csv_files import read_costs_csv, read_postings_csv
from payatlas.sources.tables import CITY_CLUSTERS, RAW_POSTINGS, TableStore
from payatlas.storage import materialize

WAREHOUSE_ENV_VAR = "PAYATLAS_WAREHOUSE"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DashboardData:
    """Postings, cities with archetypes, and skill mentions. `source` is "tables" or "files"."""

    source: str
    postings: DataFrame
    cities: DataFrame
    skills: DataFrame

    @classmethod
    def from_tables(cls, tables: TableStore) -> Self:
        """Read the datasets from a store populated by the load and analysis jobs."""
        raw_df = tables.read(RAW_POSTINGS)
        cities_df = tables.read(CITY_CLUSTERS)
        # A table can be in the catalog but have unreadable files. Force a read with count().
        for df in (raw_df, cities_df):
            df.count()
        postings_df = stage_postings(raw_df)
        return cls("tables", postings_df, cities_df, skill_facts(raw_df, postings_df))

    def market(self, lookups_dir: str) -> "LoadedMarket":
        """Return a market backed by these datasets, reading its other tables from `lookups_dir`."""
        return LoadedMarket(self.postings.sparkSession, lookups_dir, self)

    def summary(self) -> DataFrame:
        """Return the source, row count and mean salary of each dataset."""
        datasets = {
            "postings": self.postings,
            "cities": self.cities.withColumnRenamed("avg_salary_lpa", "salary_lpa"),
            "skills": self.skills,
        }
        summary_dfs = (
            df.agg(
                F.lit(self.source).alias("source"),
                F.lit(name).alias("dataset"),
                F.count("*").alias("row_count"),
                exact_mean("salary_lpa").alias("mean_salary"),
            )
            for name, df in datasets.items()
        )
        return functools.reduce(DataFrame.unionByName, summary_dfs)


@dataclass(frozen=True)
class LoadedMarket(Market):
    """A market that reads its postings, costs and skill mentions from `DashboardData`."""

    data: DashboardData

    @property
    def postings(self) -> DataFrame:
        """The loaded postings."""
        return self.data.postings

    @functools.cached_property
    def costs(self) -> DataFrame:
        """The living costs, tier and archetype of each loaded city."""
        return broadcast_if_small(city_profiles(self.data.cities))

    def mention_tallies(
        self, select: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Aggregate mention counts and salary totals by filter fields and skill.

        The loaded mentions include job title, experience level and work mode, so the postings
        filter `select` applies to them directly.
        """
        salary_sum = F.sum(to_units("salary_lpa")).alias("salary_units")
        grouped = select(self.data.skills).groupBy(*FILTER_FIELDS, "skill")
        return grouped.agg(F.count("*").alias("mentions"), salary_sum)

    def title_mentions(self) -> DataFrame:
        """Count the loaded skill mentions per job title."""
        mentions_df = self.data.skills.dropna(subset="job_title")
        return mentions_df.groupBy("job_title").agg(F.count("*").alias("mentions"))


def load_dashboard(
    spark: SparkSession, exports_path: str, costs_path: str, location: str | None = None
) -> DashboardData:
    """Load dashboard data from the warehouse, falling back to CSV if any table is unreadable.

    `location` is a directory or JDBC URL and defaults to `PAYATLAS_WAREHOUSE`. The CSV fallback
    leaves metrics unrounded, assigns archetypes by median split, and takes each posting's skills
    from its own row only.
    """
    location = location or os.environ.get(WAREHOUSE_ENV_VAR)
    if location:
        try:
            return DashboardData.from_tables(open_tables(spark, location))
        except (PySparkException, Py4JJavaError) as error:
            reason = str(error).partition("\n")[0]
            logger.warning(
                "Using the CSV files, as the built tables cannot be read: %s", reason
            )
    raw_df = materialize(read_postings_csv(spark, exports_path).drop("job_summary"))
    postings_df = stage_postings(raw_df)
    mart_df = economics.unrounded_city_economics(
        postings_df, read_costs_csv(spark, costs_path)
    )
    return DashboardData(
        "files",
        postings_df,
        median_split_archetypes(mart_df),
        skill_facts_by_row(raw_df),
    )


def write_snapshot(market: Market, tables: TableStore) -> DataFrame:
    """Overwrite the tables for the city, skill and skill-gap tabs, for all saved filter sets.

    Returns the `row_count` written per `dataset` and `filter_id`.
    """

    def write_datasets(
        build: Callable[[Market], dict[str, DataFrame]],
    ) -> dict[str, DataFrame]:
        datasets = build(market)
        write_tasks = (
            functools.partial(tables.replace_table, *item) for item in datasets.items()
        )
        return dict(zip(datasets, run_concurrently(market.spark, *write_tasks)))

    city_datasets, skill_datasets = run_concurrently(
        market.spark,
        lambda: write_datasets(_city_datasets),
        lambda: write_datasets(_skill_datasets),
    )
    return _row_counts(city_datasets | skill_datasets, market.filter_sets)


def _city_datasets(market: Market) -> dict[str, DataFrame]:
    cities_df = materialize(market.filtered_cities)
    geo_df = economics.geo_economics(cities_df)
    monthly_salary_df = trends.monthly_salary_by_mode(
        market.postings, market.filter_sets
    )
    return {
        "geo_economics": geo_df,
        "geo_map_points": economics.map_points(
            geo_df, market.table("city_coordinates")
        ),
        "city_table": economics.city_table(geo_df),
        "filtered_kpis": kpis.filtered_kpis(cities_df, market.filter_sets),
        "monthly_salary_by_mode": monthly_salary_df,
    }


def _skill_datasets(market: Market) -> dict[str, DataFrame]:
    postings_df = market.postings
    filter_sets_df = market.filter_sets
    mention_totals_df = materialize(market.mention_tallies())
    skill_stats_df, role_skills = run_concurrently(
        market.spark,
        lambda: materialize(
            skills.filtered_skill_stats(mention_totals_df, filter_sets_df)
        ),
        lambda: RoleSkills.of(
            mention_totals_df, postings_df, filter_sets_df
        ).materialized(),
    )
    return {
        "top_paying_skills": skills.top_paying_skills(skill_stats_df),
        "top_demand_skills": skills.top_demand_skills(skill_stats_df),
        "core_skills": role_skills.core(),
        "niche_skills": role_skills.niche(),
        "premium_skills": role_skills.premium(),
    }


def _row_counts(datasets: dict[str, DataFrame], filter_sets_df: DataFrame) -> DataFrame:
    def assign_weight(df: DataFrame, dataset_col: Column, weight: int) -> DataFrame:
        return df.select(
            dataset_col.alias("dataset"), "filter_id", F.lit(weight).alias("weight")
        )

    zero_counts_df = assign_weight(filter_sets_df, F.explode(F.lit(list(datasets))), 0)
    weighted_dfs = (assign_weight(df, F.lit(name), 1) for name, df in datasets.items())
    union_df = functools.reduce(DataFrame.unionByName, weighted_dfs, zero_counts_df)
    return union_df.groupBy("dataset", "filter_id").agg(
        F.sum("weight").alias("row_count")
    )
