"""Helpers for embedding arguments and model parameters in queries as literals."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def typed_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the Spark type `data_type`.

    `F.lit` would make one JVM call per element. This sends the value once, and Spark constant-folds
    it into a literal that generated code references, so new values need no recompilation.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_single_row_df(
    spark: SparkSession, schema: str, **values: object
) -> DataFrame:
    """Create a single-row DataFrame without a Python worker. Omitted columns are null."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(typed_literal(values, schema)))
    )
