"""Test the helpers for distributing work and checkpointing to shared storage."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from payatlas.cli import QUERIES
from payatlas.operators.joins import broadcast_if_small, join_skewed
from payatlas.operators.ranking import add_global_rank, top_k
from payatlas.storage import CHECKPOINT_SETTING, shared_folder
from tests.support import data_folder, make_df, collect_sorted


def create_cluster_session(conf):
    session = Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = create_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"})
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(create_cluster_session({}))


@pytest.mark.parametrize(
    ("rows", "width", "hinted"), [(0, 1, True), (9, 1, True), (9, 999, False)]
)
def test_lookup_is_broadcast_only_if_small(spark, capsys, rows, width, hinted):
    lookup = spark.range(rows).withColumn("text", F.repeat(F.lit("x"), width))
    broadcast_if_small(lookup, max_bytes=1000).explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == hinted


def test_skewed_join_returns_each_matching_row_once(spark):
    df = make_df(
        spark, "key string", [("hot",), ("hot",), ("rare",), (None,), ("absent",)]
    )
    lookup = make_df(
        spark, "key string, size int", [("hot", 9), ("rare", None), (None, 9)]
    )
    joined = join_skewed(df, lookup, ["key"], F.col("size") > 1)
    assert collect_sorted(joined) == [(None, 9), ("hot", 9), ("hot", 9), ("rare", None)]


def test_top_k_limits_each_partition_before_the_shuffle(spark, capsys):
    top_k(
        spark.range(100).withColumn("key", F.col("id") % 2), ["key"], ["id"], 3
    ).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


def test_global_rank_is_consecutive_across_range_partitions(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, False)
    try:
        ranked = add_global_rank(spark.range(1000).repartition(3), [F.desc("id")])
    finally:
        spark.conf.unset(conf_key)
    assert ranked.rdd.getNumPartitions() > 1
    assert collect_sorted(ranked) == [(value, 1000 - value) for value in range(1000)]
    assert add_global_rank(spark.range(0), ["id"]).isEmpty()


def count_postings_scans(spark) -> dict[int, int]:
    """Count raw postings scans by execution ID for the session's last 200 SQL executions."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    store = spark._jsparkSession.sharedState().statusStore()
    executions = store.executionsList(
        max(0, store.executionsCount() - 200), 200
    ).iterator()
    scans = {}
    while executions.hasNext():
        execution = executions.next()
        plan = execution.physicalPlanDescription()
        executed_plan = (
            plan.partition("\n\n\n")[0].rpartition("== Initial Plan ==")[0] or plan
        )
        node_ids = re.findall(
            r"\((\d+)\) Scan parquet.*\n.*\n.*\nLocation.*raw_postings", plan
        )
        scans[execution.executionId()] = sum(
            f"({node_id})" in executed_plan for node_id in node_ids
        )
    return scans


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("recommend_cities", 1),
        ("posting_quality_report", 1),
        ("geo_economics", 2),
    ],
)
def test_queries_avoid_redundant_postings_scans(spark, name, scans):
    last_id = max(count_postings_scans(spark), default=-1)
    QUERIES[name](spark, data_folder("sf0.001")).collect()
    assert (
        sum(
            count
            for exec_id, count in count_postings_scans(spark).items()
            if exec_id > last_id
        )
        == scans
    )
