"""Access to a job market's input tables (`NAME.parquet` in one folder) and base datasets."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payatlas.operators import economics
from payatlas.operators.filters import FILTER_FIELDS, merge_equivalent_titles
from payatlas.operators.locations import EmployerLocations
from payatlas.operators.mentions import mentions_per_title, aggregate_mentions
from payatlas.operators.staging import stage_postings
from payatlas.operators.tallies import aggregate_postings
from payatlas.schemas import PROFILE_COLUMNS, table_schema
from payatlas.sources.tables import CITY_COSTS, RAW_POSTINGS
from payatlas.storage import list_committed_versions, materialize, stored_bytes

_WAREHOUSE_TABLES = {"raw_postings": RAW_POSTINGS, "city_costs": CITY_COSTS}
# Lookup tables whose size is independent of the number of postings.
_LOOKUP_TABLES = (
    "city_costs",
    "city_coordinates",
    "fallback_cities",
    "filter_sets",
    "trend_views",
)
_MAX_LOOKUP_BYTES = 2**20


@dataclass(frozen=True)
class Market:
    """Lazy access to the tables in `folder`. Explicit schemas avoid a schema inference job."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return a table's path, using the latest committed version for warehouse tables."""
        if table_name in _WAREHOUSE_TABLES:
            if versions := list_committed_versions(
                self.spark, f"{self.folder}/{_WAREHOUSE_TABLES[table_name]}"
            ):
                return versions[-1]
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read one of the tables in `schemas.TABLE_TYPES`.

        Small lookup tables get a broadcast hint to avoid shuffling postings by city or title on
        clusters where automatic broadcast joins are disabled.
        """
        path = self.path(table_name)
        df = self.spark.read.schema(table_schema(table_name)).parquet(path)
        if (
            table_name in _LOOKUP_TABLES
            and stored_bytes(self.spark, path) <= _MAX_LOOKUP_BYTES
        ):
            return F.broadcast(df)
        return df

    @cached_property
    def raw(self) -> DataFrame:
        """All raw postings."""
        return self.table("raw_postings")

    @cached_property
    def postings(self) -> DataFrame:
        """Staged postings that have a salary and a city."""
        return stage_postings(self.raw)

    @cached_property
    def costs(self) -> DataFrame:
        """Living costs per city."""
        return self.table("city_costs")

    @cached_property
    def filter_sets(self) -> DataFrame:
        """Saved filters on job title, level and work mode."""
        return self.table("filter_sets")

    @cached_property
    def locations(self) -> EmployerLocations:
        """Lookup tables for resolving remote jobs to employer locations."""
        return EmployerLocations(
            self.table("company_headquarters"), self.table("fallback_cities")
        )

    @cached_property
    def city_mart(self) -> DataFrame:
        """Salary, costs and disposable income per city and tier."""
        return economics.city_economics(self.postings, self.costs)

    @cached_property
    def filtered_cities(self) -> DataFrame:
        """City mart metrics per filter set, with remote jobs resolved to employer locations."""
        return economics.filtered_cities(
            self.postings, self.costs, self.locations, self.filter_sets
        )

    @cached_property
    def profile_tallies(self) -> DataFrame:
        """Posting aggregates for the salary model, filter sets and mart, computed in one scan."""
        postings = merge_equivalent_titles(self.postings, self.filter_sets)
        return materialize(
            aggregate_postings(postings, *PROFILE_COLUMNS, "location_tier", "job_title")
        )

    def mention_tallies(
        self,
        filter_postings: Callable[[DataFrame], DataFrame] = lambda postings: postings,
    ) -> DataFrame:
        """Aggregate the filtered postings' mentions and pay by skill, title, level and mode."""
        return aggregate_mentions(
            self.raw, filter_postings(self.postings), *FILTER_FIELDS
        )

    def title_mentions(self) -> DataFrame:
        """Count skill mentions per job title."""
        return mentions_per_title(self.raw, self.postings)
