"""Deduplicate redelivered rows in a stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payatlas.functions.text import row_digest

_DEDUP_BUCKETS = 64


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives. Requires update mode.

    Duplicates can arrive at any time, so every distinct row stays in the state store. Unlike
    `dropDuplicates`, partial aggregation combines duplicates before the shuffle, avoiding skew from
    heavily duplicated rows. `current_timestamp` is the batch timestamp and is stable on replay.
    """
    timestamped = df.withColumn("_batch_time", F.current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    aggregated = timestamped.groupBy(df.columns).agg(is_new.alias("_is_new"))
    return aggregated.filter("_is_new").drop("_is_new")


def deduplicate_stream_by_digest(
    df: DataFrame, *output_cols: Column | str
) -> DataFrame:
    """Deduplicate on a full-row digest and return `output_cols`. State holds digests, not rows.

    Rows are first deduplicated with a salt derived from the input partition ID to mitigate skew.
    """
    digest = row_digest(*df.columns)
    salt = F.spark_partition_id() % _DEDUP_BUCKETS
    salted = df.select(digest.alias("_digest"), salt.alias("_lane"), *output_cols)
    partially_deduplicated = salted.dropDuplicates(["_digest", "_lane"])
    return partially_deduplicated.dropDuplicates(["_digest"]).drop("_digest", "_lane")
