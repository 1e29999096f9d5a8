"""Balance shards by bytes, tokens and rows using vector bin packing.

Groups are assigned in descending size order, each to the shard that maximizes the dot product of
its load and the remaining capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
To parallelize this, groups of similar size form a tier, and each tier is hash-partitioned into
lanes. Each lane fills its share of every shard's remaining capacity, and each tier corrects the
imbalance left by tiers of larger groups.
"""

from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payatlas.llm.frames import unwrap_records, wrap_records
from payatlas.llm.scratch import ScratchSpace, store

RECORD_HEADER_BYTES = 8
_LOAD_COLUMNS = ("bytes", "tokens", "rows")
# Maximum size ratio between the largest and smallest groups in a tier.
_TIER_RATIO = 256
_ROWS_PER_RUN = 100_000
# A group that exceeds shard capacity is split into this many parts per shard.
_PARTS_PER_SHARD = 16


def record_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 for null) plus the record header size."""
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_HEADER_BYTES
    )


def word_count() -> Column:
    """Count the words in `text`, as a proxy when token counts are unavailable."""
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")


def text_group_key() -> Column:
    """Return a compact hash key for grouping identical texts. Null texts get a null key."""
    return F.unhex(F.md5("text"))


def assign_shards(
    df: DataFrame,
    num_shards: int,
    group_key: Column,
    size_bytes: Column,
    token_count: Column,
    lane_groups: int = 50_000,
    split_oversized: bool = True,
) -> DataFrame:
    """Assign each row a `shard` and a `slot`, numbered consecutively from 0 in pseudorandom order.

    Rows with the same `group_key`, including null, share a shard. A group is split only if it
    exceeds a shard's byte capacity; without `split_oversized` it overfills one shard instead.
    Bytes take priority: a group goes to a shard where its bytes fit, falling back to the one with
    the most free bytes. Duplicate rows each get a slot, and null sizes or token counts are treated
    as 0. Each task assigns about `lane_groups` groups, and only per-tier and per-shard totals are
    collected to the driver.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    measures = {"bytes": size_bytes, "tokens": token_count, "rows": F.lit(1)}
    loads = {
        name: F.coalesce(load, F.lit(0)).cast("long") for name, load in measures.items()
    }
    composite_key = F.struct(
        group_key.alias("value"), F.lit(None).cast("int").alias("part")
    )
    row_id = F.monotonically_increasing_id()
    input_df = store(
        wrap_records(df, group=composite_key, row=row_id, **loads), "shard-input"
    )
    with ScratchSpace(df.sparkSession) as scratch:
        groups_df = scratch.store(input_df.groupBy("group").agg(*_sum_loads()))
        totals = np.array(
            [total or 1 for total in groups_df.agg(*_sum_loads()).first()], float
        )
        oversized_df = groups_df.filter(
            (F.col("bytes") > float(totals[0] / num_shards)) & (F.col("rows") > 1)
        )
        members_df = input_df
        if split_oversized and not oversized_df.isEmpty():
            members_df = _split_oversized_groups(
                input_df, oversized_df, num_shards * _PARTS_PER_SHARD
            )
            groups_df = scratch.store(members_df.groupBy("group").agg(*_sum_loads()))
        group_shards_df = _place_groups(
            groups_df, totals, num_shards, lane_groups, scratch
        )
        row_shards_df = members_df.join(group_shards_df, "group").select("row", "shard")
        slots_df = store(
            _assign_slots(row_shards_df, int(totals[-1]), scratch), "shard-slots"
        )
    return unwrap_records(input_df.join(slots_df, "row"), "shard", "slot")


def shard_documents(docs: DataFrame, num_shards: int) -> DataFrame:
    """Assign documents to shards, colocating identical texts and using word counts as token counts."""
    return assign_shards(
        docs, num_shards, text_group_key(), record_size(), word_count()
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by `shard`. Each file holds a sorted range of slots."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def place_by_dot_product(loads: np.ndarray, free_capacity: np.ndarray) -> np.ndarray:
    """Greedily assign each load to a bin, in order. Only the first dimension is checked for fit."""
    free_capacity = free_capacity.copy()
    bins = np.empty(len(loads), np.int32)
    primary_capacity = free_capacity[:, 0]
    for i, load in enumerate(loads):
        best_bin = np.where(
            primary_capacity >= load[0], free_capacity @ load, -np.inf
        ).argmax()
        bins[i] = best_bin = (
            best_bin
            if primary_capacity[best_bin] >= load[0]
            else primary_capacity.argmax()
        )
        free_capacity[best_bin] -= load
    return bins


def _sum_loads() -> list[Column]:
    return [F.sum(name).alias(name) for name in _LOAD_COLUMNS]


def _split_oversized_groups(
    df: DataFrame, oversized_df: DataFrame, num_parts: int
) -> DataFrame:
    """Split oversized groups by salting their keys. There must be fewer such groups than shards."""
    part_counts_df = F.broadcast(
        oversized_df.select("group", F.lit(num_parts).alias("parts"))
    )
    salted_key = F.col("group").withField("part", F.pmod(F.hash("row"), F.col("parts")))
    return df.join(part_counts_df, "group", "left").withColumn("group", salted_key)


def _place_groups(
    groups_df: DataFrame,
    totals: np.ndarray,
    num_shards: int,
    lane_groups: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Assign a `shard` to each `group`. Loads and capacities are fractions of `totals`."""
    normalized_loads = {
        name: F.col(name) / float(total) for name, total in zip(_LOAD_COLUMNS, totals)
    }
    tier = F.floor(-F.log(float(_TIER_RATIO), F.greatest(*_LOAD_COLUMNS)))
    groups_df = groups_df.withColumns(normalized_loads).withColumn("tier", tier)
    free_capacity = np.full((num_shards, len(_LOAD_COLUMNS)), 1 / num_shards)
    assignment_dfs = [groups_df.select("group", F.lit(0).alias("shard")).limit(0)]
    tier_stats_df = groups_df.groupBy("tier").agg(F.count("*"), *_sum_loads())
    for tier_id, num_groups, *tier_load in sorted(tier_stats_df.collect()):
        tier_df = groups_df.filter(F.col("tier") == tier_id)
        num_lanes = ceil(num_groups / lane_groups)
        assigned_df = scratch.store(
            _place_tier(tier_df.drop("tier"), tier_load, free_capacity, num_lanes)
        )
        for shard, *load in assigned_df.groupBy("shard").agg(*_sum_loads()).collect():
            free_capacity[shard] -= load
        assignment_dfs.append(assigned_df.select("group", "shard"))
    return reduce(DataFrame.unionByName, assignment_dfs)


def _place_tier(
    groups_df: DataFrame,
    tier_load: list[float],
    free_capacity: np.ndarray,
    num_lanes: int,
) -> DataFrame:
    """Assign a tier's groups to shards, dividing `free_capacity` among lanes in proportion to load."""
    capacity_per_load = free_capacity / np.where(tier_load, tier_load, 1)

    def place_lane(lane: pa.Table) -> pa.Table:
        loads = np.column_stack([lane[name].to_numpy() for name in _LOAD_COLUMNS])
        order = np.lexsort((lane["turn"].to_numpy(), -loads.max(axis=1)))
        shard_ids = place_by_dot_product(
            loads[order], capacity_per_load * loads.sum(axis=0)
        )
        return lane.take(order).append_column("shard", pa.array(shard_ids))

    group_hash = F.xxhash64("group")
    lanes_df = groups_df.withColumns(
        {"turn": group_hash, "lane": F.pmod(group_hash, F.lit(num_lanes))}
    )
    output_schema = lanes_df.withColumn("shard", F.lit(0)).schema.toNullable()
    return (
        lanes_df.groupBy("lane")
        .applyInArrow(place_lane, output_schema)
        .drop("turn", "lane")
    )


def _assign_slots(
    assigned_df: DataFrame, num_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Number rows within each hash bucket (`run`) of a shard, offset by the rows in earlier runs."""
    num_partitions = int(
        assigned_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_runs = max(num_partitions, ceil(num_rows / _ROWS_PER_RUN))
    assigned_df = scratch.store(
        assigned_df.withColumn("run", F.pmod(F.xxhash64("row"), F.lit(num_runs)))
    )
    run_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("run")
    ) - F.col("count")
    offsets_df = (
        assigned_df.groupBy("shard", "run").count().withColumn("before", run_offset)
    )
    run_window = Window.partitionBy("shard", "run").orderBy(F.xxhash64("row"), "row")
    slot = F.col("before") + F.row_number().over(run_window) - 1
    return assigned_df.join(offsets_df, ["shard", "run"]).select(
        "row", "shard", slot.alias("slot")
    )
