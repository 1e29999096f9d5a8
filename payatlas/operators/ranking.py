"""Ranking operators that avoid shuffling a large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payatlas.functions.literals import typed_literal
from payatlas.storage import materialize


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based `rank`.

    Spark applies the limit in every input partition before the shuffle, so a skewed group sends at
    most `k` rows per partition.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= k)


def add_global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based `rank` over the whole table.

    Rows are range-partitioned by the sort and numbered within each partition. Only one summary
    row per partition is collected, to offset its numbers by the count of preceding rows.
    """
    position_columns = {
        "_range": F.spark_partition_id(),
        "_at": F.monotonically_increasing_id(),
    }
    indexed = materialize(df.orderBy(*order_by).withColumns(position_columns))
    partition_stats = indexed.groupBy("_range").agg(
        F.min("_at").alias("start"), F.count("*").alias("size")
    )
    offsets, next_rank = {}, 1
    for partition in sorted(partition_stats.collect(), key=lambda row: row.start):
        offsets[partition["_range"]] = next_rank - partition.start
        next_rank += partition.size
    rank = (
        F.col("_at")
        + typed_literal(offsets, "map<string, bigint>")[F.col("_range").cast("string")]
    )
    return indexed.select(*df.columns, rank.cast("int").alias("rank"))
