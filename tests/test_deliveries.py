"""Test that merged tables are unaffected by batching, arrival order, replays and interruptions."""

import datetime

import pytest
from pyspark.sql import functions as F

from payatlas.plans.deliveries import IndustryTrends, LatestPostings
from payatlas.sources import merged_table
from payatlas.sources.merged_table import LoggedTable, MergedTable
from payatlas.storage import stored_bytes
from tests.support import make_df, postings, collect_sorted

JANUARY = datetime.datetime(2024, 1, 20)
APRIL = datetime.datetime(2024, 4, 1)
SCHEMA = "key int, value string"


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    target = MergedTable(
        spark, str(tmp_path), SCHEMA, locality=F.col("key"), partitions=2
    )
    assert target.read().isEmpty()
    target.upsert(
        "a/1", make_df(spark, SCHEMA, [(None, "old"), (1, "old"), (2, "old")]), ["key"]
    )
    target.upsert("a*1", make_df(spark, SCHEMA, [(None, "new"), (4, "new")]), ["key"])
    target.upsert("empty", make_df(spark, SCHEMA, []), ["key"])
    assert collect_sorted(target.read()) == [
        (None, "new"),
        (1, "old"),
        (2, "old"),
        (4, "new"),
    ]
    assert [path.rpartition("/")[2] for path in target.superseded()] == ["part=0"]


def test_upsert_writes_one_file_per_partition(spark, tmp_path):
    target = MergedTable(
        spark, str(tmp_path), "id bigint", locality=F.col("id"), partitions=10
    )
    target.upsert("wide", spark.range(100, numPartitions=4), ["id"])
    assert (target.read().count(), len(target.read().inputFiles())) == (100, 10)


@pytest.mark.parametrize("order", ["aba", "ba"])
def test_keeps_latest_version_regardless_of_delivery_order(spark, tmp_path, order):
    deliveries = {
        "a": postings(
            spark,
            {"job_id": 1, "received_at": APRIL, "salary_lpa": None},
            {"job_id": 2, "received_at": JANUARY, "salary_lpa": None},
            {"job_id": 3, "received_at": None, "salary_lpa": 30.0},
            {"job_id": None},
        ),
        "b": postings(
            spark, *({"job_id": job_id, "received_at": JANUARY} for job_id in (1, 2, 3))
        ),
    }
    for name in order:
        latest = LatestPostings(spark, str(tmp_path))
        latest.add(name, deliveries[name])
    assert collect_sorted(latest.read(), "job_id", "salary_lpa") == [
        (1, None),
        (2, 10.0),
        (3, 10.0),
    ]
    assert latest.quarantined().count() == 1


def test_delivery_is_applied_exactly_once_after_interrupted_commit(
    spark, tmp_path, monkeypatch
):
    on_time = postings(
        spark, {"received_at": JANUARY}, {"date_posted": "?"}, {"industry": None}
    )
    late = postings(spark, {"received_at": APRIL, "salary_lpa": 20.0, "job_id": None})
    IndustryTrends(spark, str(tmp_path)).add("on time", on_time)

    def fail_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(merged_table, "mark_committed", fail_commit)
        IndustryTrends(spark, str(tmp_path)).add("late", late)

    trends = IndustryTrends(spark, str(tmp_path))
    assert collect_sorted(trends.read(), "late_rows") == [(0,), (0,)]
    trends.add("late", late)
    trends.add("late", late)
    assert collect_sorted(trends.read()) == [
        (None, "Retail", 1, 10, 0),
        ("2024Q1", "Retail", 1, 15, 1),
    ]


def test_small_delivery_into_large_table_has_low_write_amplification(spark, tmp_path):
    latest = LatestPostings(spark, str(tmp_path))
    revised = {"job_id": 7, "received_at": APRIL}
    ids = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(200_000)))
    latest.add("all", postings(spark, {}).withColumn("job_id", ids))
    bytes_before = stored_bytes(spark, str(tmp_path))
    latest.add("one", postings(spark, revised))
    assert stored_bytes(spark, str(tmp_path)) < 1.02 * bytes_before
    assert collect_sorted(latest.read().groupBy("received_at").count()) == [
        (None, 199_999),
        (APRIL, 1),
    ]


def test_compaction_skips_large_segment_and_cleanup_is_scoped_to_own_run(
    spark, tmp_path
):
    def open_table():
        def sum_by_id(df):
            return df.groupBy("id").agg(F.sum("n").alias("n"))

        return LoggedTable(
            spark, str(tmp_path), "id long, n long", ["id"], sum_by_id, max_segments=3
        )

    open_table().add("large", spark.range(50_000).selectExpr("id", "1L AS n"))
    logged_table = open_table()
    for name in "abcc":
        logged_table.add(name, spark.range(2).selectExpr("id", "1L AS n"))
    open_table().remove_own_superseded()
    assert [path.split("/")[-2] for path in open_table().superseded()] == [
        "from-a",
        "from-b",
    ]
    logged_table.remove_own_superseded()
    assert open_table().superseded() == []
    assert collect_sorted(open_table().read().groupBy("n").count()) == [
        (1, 49_998),
        (4, 2),
    ]
