"""Named tables stored as Parquet in one folder, optionally registered in Spark's catalog."""

import hashlib
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payatlas.storage import (
    list_committed_versions,
    qualify_path,
    mark_committed,
    new_scratch_path,
    next_version_path,
    list_subfolders,
)


class TableFolder:
    """A folder of versioned Parquet tables, laid out as `<table>/<version>`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = qualify_path(spark, location)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty instance in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "tables"))

    def versions(self, name: str) -> list[str]:
        """List a table's committed versions, oldest first.

        A retention policy may delete all but the latest.
        """
        return list_committed_versions(self.spark, f"{self.location}/{name}")

    def path(self, name: str) -> str:
        """Return the path of a table's latest committed version."""
        if not (versions := self.versions(name)):
            raise FileNotFoundError(
                f"There is no complete table {name} in {self.location}."
            )
        return versions[-1]

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.spark.read.parquet(self.path(name))

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the stored table.

        The data is written as a new version, so a failed write leaves the previous version intact.
        """
        version_path = next_version_path(self.spark, f"{self.location}/{name}")
        df.write.parquet(version_path)
        mark_committed(self.spark, version_path)
        return self.spark.read.schema(df.schema).parquet(version_path)


class Warehouse(TableFolder):
    """A table folder registered as a catalog schema, which adds support for views and SQL queries.

    The schema name is derived from the location unless `schema` is given.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: str | None = None
    ) -> None:
        super().__init__(spark, location)
        digest = hashlib.sha256(self.location.encode()).hexdigest()
        self.schema = schema or f"payatlas_{digest[:12]}"
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.schema}` LOCATION :location",
            {"location": self.location},
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, schema-qualified name of a table or view for use in SQL."""
        return f"`{self.schema}`.`{name}`"

    def read(self, name: str) -> DataFrame:
        """Read a table or view from the catalog."""
        return self.spark.table(self.qualified(name))

    def exists(self, name: str) -> bool:
        """Return whether the table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def kind(self, name: str) -> str:
        """Return the relation type: `table` or `view`."""
        is_view = self.spark.catalog.getTable(self.qualified(name)).tableType == "VIEW"
        return "view" if is_view else "table"

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version, point the catalog entry at it, and return the stored table."""
        stored_df = super().replace_table(name, df)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
        self.link_table(name, self.path(name), stored_df.schema)
        return self.read(name)

    def link_table(
        self, name: str, path: str, schema: StructType | None = None
    ) -> None:
        """Register existing Parquet data as an external table, without copying it."""
        self.spark.catalog.createTable(self.qualified(name), path, "parquet", schema)

    def link_stored_tables(self) -> list[str]:
        """Register previously committed tables missing from the catalog, and return their names.

        Without a metastore, catalog entries are lost when the Spark application ends.
        """
        unregistered_tables = [
            name
            for name in list_subfolders(self.spark, self.location)
            if self.versions(name) and not self.exists(name)
        ]
        for name in unregistered_tables:
            self.link_table(name, self.path(name))
        return unregistered_tables

    def replace_view(self, name: str, query: str) -> None:
        """Create or replace a view from a SQL query."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def drop_view(self, name: str) -> None:
        """Drop a view if it exists."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")
