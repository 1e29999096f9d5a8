"""Tests for shard balancing, group co-location and slot assignment."""

from collections import defaultdict
from random import Random

import numpy as np

from payatlas.llm import sharding
from payatlas.llm.queries import document_shards
from tests.llm.support import documents, sort_rows, make_text, with_edge_case_rows
from tests.support import data_folder


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def shard_imbalance(shards, weight_fn):
    totals = [sum(map(weight_fn, shard_rows)) for shard_rows in shards.values()]
    return np.ptp(totals) / np.mean(totals)


def test_shards_are_balanced_by_bytes_tokens_and_rows(spark):
    shards = group_by_shard(document_shards(spark, data_folder("sf0.1")).collect())
    assert sorted(shards) == list(range(24))
    assert shard_imbalance(shards, lambda row: row.size) < 0.002
    assert shard_imbalance(shards, lambda row: row.n_tokens) < 0.03
    assert shard_imbalance(shards, lambda row: 1) < 0.05


def test_skewed_group_stays_in_one_shard(spark, tmp_path):
    rng = Random(6)
    rows = [(i, make_text(i, rng.randint(1, 200))) for i in range(600)]
    docs = documents(
        spark, with_edge_case_rows(rows + [(7, "same")] * 300 + [(8, None)] * 5)
    )
    sharding_exprs = (
        sharding.text_group_key(),
        sharding.record_size(),
        sharding.word_count(),
    )
    assigned = sharding.assign_shards(docs, 5, *sharding_exprs, lane_groups=200)
    sharding.write_shards(assigned, str(tmp_path / "shards"))
    stored_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sort_rows(row[:-2] for row in stored_rows) == sort_rows(docs.collect())
    assert len({(row.text, row.shard) for row in stored_rows}) == len(
        {row.text for row in stored_rows}
    )
    assert (
        shard_imbalance(
            group_by_shard(stored_rows), lambda row: len((row.text or "").encode()) + 8
        )
        < 0.02
    )


def test_splits_only_oversized_groups(spark):
    rows = [(i, make_text(i // 2 if i % 3 else -1, 40)) for i in range(900)]
    docs = documents(spark, rows)
    assigned = sharding.shard_documents(docs, 8).collect()
    assert sort_rows(row[:-2] for row in assigned) == sort_rows(docs.collect())
    assert (
        shard_imbalance(group_by_shard(assigned), lambda row: len(row.text) + 8) < 0.03
    )
    small_group_rows = [row for row in assigned if row.text != rows[0][1]]
    assert len({(row.text, row.shard) for row in small_group_rows}) == len(
        {row.text for row in small_group_rows}
    )

    sharding_exprs = (
        sharding.text_group_key(),
        sharding.record_size(),
        sharding.word_count(),
    )
    unsplit_rows = sharding.assign_shards(
        docs, 8, *sharding_exprs, split_oversized=False
    ).collect()
    assert len({row.shard for row in unsplit_rows if row.text == rows[0][1]}) == 1


def test_dot_product_placement_matches_loads_to_free_capacity():
    free_capacity = np.array([[5.0, 9.0, 1.0], [5.0, 1.0, 9.0], [0.5, 99.0, 99.0]])
    loads = np.array(
        [[1.0, 3.0, 0.0], [1.0, 0.0, 3.0], [0.5, 1.0, 1.0], [9.0, 0.0, 1.0]]
    )
    assert sharding.place_by_dot_product(loads, free_capacity).tolist() == [0, 1, 2, 0]


def test_empty_input_returns_empty_shards(spark):
    assert sharding.shard_documents(documents(spark, []), 3).collect() == []
