"""Shared defaults and deterministic partitioning for the two random forest models."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

TREES = 50
SEED = 42

_MIN_ROWS_PER_TASK = 500
_MAX_ROWS_PER_TASK = 25_000
_DEFAULT_NUM_TASKS = 8


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort training data so that its layout depends only on its contents.

    MLlib draws each tree's bootstrap sample per partition and in row order. Without this, the same
    seed would produce a different forest on another cluster or after an executor failure.
    """
    base_partitions = min(_DEFAULT_NUM_TASKS, math.ceil(row_count / _MIN_ROWS_PER_TASK))
    num_partitions = max(base_partitions, math.ceil(row_count / _MAX_ROWS_PER_TASK), 1)
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
