"""Size-checked broadcasts, hot key detection, null-safe and skewed joins, and repartitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payatlas.storage import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
# Conservative size estimate per value in a broadcast row, excluding string contents.
_BYTES_PER_VALUE = 16
# Minimum number of occurrences in the sample for a key to be considered hot.
_HOT_KEY_SAMPLE_HITS = 5


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize `lookup` and hint a broadcast join if it fits in `max_bytes`, else sort-merge.

    Spark estimates an aggregate's size from its input, so it would shuffle the large side of a join
    before discovering that the aggregate is small enough to broadcast.
    """
    lookup = materialize(lookup)
    [(size_bytes,)] = lookup.select(F.sum(_estimate_row_bytes(lookup))).collect()
    return (
        F.broadcast(lookup) if (size_bytes or 0) <= max_bytes else lookup.hint("merge")
    )


def find_hot_keys(df: DataFrame, key: str, min_rows: int) -> DataFrame | None:
    """Return the values of `key` with roughly `min_rows` or more rows, or None if there are none.

    Detection relies on a single sample, so use the result only to choose between equivalent joins.
    """
    counts = (
        df.select(key)
        .sample(_HOT_KEY_SAMPLE_HITS / min_rows, seed=0)
        .groupBy(key)
        .count()
    )
    hot_keys = materialize(
        counts.filter(F.col("count") >= _HOT_KEY_SAMPLE_HITS).select(key)
    )
    return None if hot_keys.isEmpty() else hot_keys


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping only the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], is_hot: Column
) -> DataFrame:
    """Perform a null-safe inner join to a potentially large `lookup` with known hot keys.

    Lookup rows matching `is_hot` are broadcast, so only rows with non-hot keys are shuffled.
    """
    lookup = materialize(lookup)
    hot_lookup = broadcast_if_small(lookup.filter(is_hot))
    non_hot = join_null_safe(df, hot_lookup, keys, "left_anti")
    return join_null_safe(df, hot_lookup, keys).unionByName(
        join_null_safe(non_hot, lookup, keys)
    )


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Hash partition rows across all cores before a compute-intensive stage.

    Adaptive query execution coalesces partitions by size and would run such a stage as one task.
    """
    spark = df.sparkSession
    num_partitions = 2 * spark.sparkContext.defaultParallelism
    # Spark would skip a repartition to the default count right after a shuffle on the same keys.
    if num_partitions == int(spark.conf.get("spark.sql.shuffle.partitions")):
        num_partitions += 1
    return df.repartition(num_partitions, *keys)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Return an upper bound on row size in bytes, assuming numeric and string columns."""
    string_cols = "".join(
        f", `{name}`" for name, dtype in df.dtypes if dtype == "string"
    )
    return F.expr(
        f"octet_length(concat_ws(''{string_cols})) + {_BYTES_PER_VALUE * len(df.columns)}"
    )
