"""Intermediate tables materialized in the cluster's shared storage.

A materialized table survives executor loss, supports column pruning, and gives the planner accurate
size statistics. It also drops partitioning metadata, which lets AQE split skewed join partitions.
"""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from payatlas.storage import (
    list_committed_versions,
    mark_committed,
    new_scratch_path,
    next_version_path,
    remove_own_folder,
)


def store(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Write `df` to a new scratch directory and read it back. The directory is not cleaned up."""
    return _materialize(df, new_scratch_path(df.sparkSession, purpose), compression)


def read_or_compute(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the latest committed version at `path`, computing and writing it first if none exists."""
    if not list_committed_versions(spark, path):
        version_path = next_version_path(spark, path)
        _materialize(compute(), version_path)
        mark_committed(spark, version_path)
    return spark.read.parquet(list_committed_versions(spark, path)[-1])


class ScratchSpace:
    """Context manager that stores temporary tables in a new directory and deletes it on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._tables = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` to a temporary table and read it back."""
        self._tables += 1
        return _materialize(df, f"{self._folder}/{self._tables}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        remove_own_folder(self._spark, self._folder)


def _materialize(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    # Most columns hold hashes, so Parquet would build a dictionary only to fall back to plain encoding.
    df.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression=compression
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
