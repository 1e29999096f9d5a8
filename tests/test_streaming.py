"""Streaming results match batch results, including after a restart that replays a micro-batch."""

import dataclasses
import datetime
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from payatlas import storage
from payatlas.operators.ranking import top_k
from payatlas.queries.postings_sql import RESOLVED_POSTINGS
from payatlas.queries.shared_sql import MONTH
from payatlas.schemas import CITY_KEY
from payatlas.sources import merged_table
from payatlas.streaming import marts, sinks
from payatlas.streaming.archetype_changes import track_archetype_changes
from payatlas.streaming.ingest import ingest_exports
from payatlas.streaming.jobs import read_table_stream
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    postings,
    collect_sorted,
    write_export,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def crash(monkeypatch):
    """Run a job and fail it after the sink commits a batch, before Spark's checkpoint commit."""

    def commit_and_fail(spark, folder):
        storage.mark_committed(spark, folder)
        raise InterruptedError

    def run_until_failure(job):
        with monkeypatch.context() as patched:
            for module in (merged_table, sinks):
                patched.setattr(module, "mark_committed", commit_and_fail)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                job.catch_up()

    return run_until_failure


@pytest.fixture
def deliver(spark, tmp_path, crash):
    """Run a job on two input batches, with a restart between them and a crash during the second."""

    def run_batches(build_job, table_name, first_df, second_df):
        input_path = str(tmp_path / "inbox")

        def create_job():
            return build_job(
                read_table_stream(spark, table_name, input_path),
                str(tmp_path / "output"),
            )

        first_df.write.parquet(f"{input_path}/first")
        create_job().catch_up()
        second_df.write.parquet(f"{input_path}/second")
        crash(create_job())
        return create_job().catch_up()

    return run_batches


def split_into_batches(df):
    in_first_batch = F.hash(*df.columns) % 2 == 0
    return df.filter(in_first_batch), df.filter(~in_first_batch)


def test_each_export_is_ingested_exactly_once(spark, tmp_path, crash):
    def build_job():
        return ingest_exports(
            spark, str(tmp_path / "inbox"), str(tmp_path / "output"), 1
        )

    write_export(tmp_path / "inbox" / "a.csv", {}, {"job_id": "J-2"})
    build_job().catch_up()
    write_export(tmp_path / "inbox" / "b.csv", {}, {"city": "NA"})
    os.utime(tmp_path / "inbox" / "b.csv", (1, 1))
    write_export(tmp_path / "inbox" / "header only.csv")
    crash(build_job())
    assert collect_sorted(build_job().catch_up(), "job_id", "city") == [
        (1, "Alpha"),
        (1, "Alpha"),
        (2, None),
    ]
    assert (
        spark.read.parquet(str(tmp_path / "output" / "quarantine" / "*")).count() == 1
    )


def test_stream_fails_on_invalid_header_and_recovers_once_fixed(spark, tmp_path):
    export_path = tmp_path / "inbox" / "a.csv"
    write_export(export_path, {}, {"salary_lpa": "1e999"})
    csv_text = export_path.read_text() * 2
    export_path.write_text(csv_text.replace("COMPANY,INDUSTRY", "INDUSTRY,COMPANY"))
    job = ingest_exports(spark, str(export_path.parent), str(tmp_path / "output"))
    with pytest.raises(StreamingQueryException, match="expected columns"):
        job.catch_up()
    export_path.write_text(csv_text)
    assert collect_sorted(job.catch_up(), "company") == [("Acme",)] * 2
    faults = collect_sorted(
        spark.read.parquet(str(tmp_path / "output" / "quarantine" / "*")), "fault"
    )
    assert faults == [("repeated header",), *[("salary_lpa is not a number",)] * 2]


def test_streaming_city_mart_matches_batch_result(market, deliver):
    def build_job(stream_df, output_path):
        return marts.track_city_economics(stream_df, market.costs, output_path)

    assert_same_rows(
        deliver(build_job, "raw_postings", *split_into_batches(market.raw)),
        market.city_mart,
    )


def test_streaming_market_trends_match_reference_sql(market, deliver):
    def build_job(stream_df, output_path):
        return marts.track_market_trends(stream_df, market.locations, output_path)

    reference_sql = f"""
        SELECT {MONTH} AS month, city, count(job_id) AS hiring_volume, avg(salary_lpa) AS avg_salary
        FROM {RESOLVED_POSTINGS} GROUP BY ALL
    """
    assert_matches_sql(
        deliver(build_job, "raw_postings", *split_into_batches(market.raw)),
        reference_sql,
        market.folder,
    )


def test_skill_demand_drops_only_exact_duplicates(spark, deliver):
    received_at = datetime.datetime(2024, 1, 15)
    original_row = {"job_id": 1, "received_at": received_at, "company": None}
    later_row = {
        **original_row,
        "received_at": received_at + datetime.timedelta(microseconds=1),
    }
    other_row = {
        "skills_required": "\tSQL,",
        "date_posted": "2023-05-01",
        "salary_lpa": 30.0,
    }
    first_df = postings(spark, original_row, original_row)
    second_df = postings(
        spark, original_row, later_row, {**original_row, "company": ""}, other_row
    )
    may = datetime.date(2023, 5, 1)
    january = datetime.date(2024, 1, 15)
    assert collect_sorted(
        deliver(marts.track_skill_demand, "raw_postings", first_df, second_df)
    ) == [
        ("", 1, 30.0, may, may),
        ("SQL", 4, 15.0, may, january),
    ]


def test_deduplicates_across_batches_after_first_batch_fails(spark, tmp_path):
    input_path = str(tmp_path / "inbox")
    output_path = str(tmp_path / "output")
    for name in "abc":
        postings(spark, {}).write.parquet(f"{input_path}/{name}")
    job = marts.track_skill_demand(
        read_table_stream(spark, "raw_postings", input_path, 1), output_path
    )

    def compute_and_fail(batch_df, _):
        batch_df.count()
        raise InterruptedError

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        dataclasses.replace(job, store=compute_and_fail).catch_up()
    assert collect_sorted(job.catch_up(), "skill", "mentions") == [("SQL", 1)]
    assert all(spark.conf.get(name, None) is None for name in job.settings)


def test_archetype_change_log_is_consistent_and_ends_at_batch_result(
    market, clusters, deliver
):
    def build_job(stream_df, output_path):
        return track_archetype_changes(stream_df, market.costs, output_path)

    changes_df = deliver(build_job, "raw_postings", *split_into_batches(market.raw))
    current_archetypes = {}
    for _, *key, previous_archetype, archetype in collect_sorted(
        changes_df, *changes_df.columns[:5]
    ):
        assert previous_archetype == current_archetypes.get(tuple(key)) != archetype
        current_archetypes[tuple(key)] = archetype
    assert not changes_df.dropna(subset="previous_archetype").isEmpty()

    latest_df = top_k(changes_df, CITY_KEY, [F.desc("batch_id")], 1).dropna(
        subset="archetype"
    )
    columns = (*CITY_KEY, "archetype")
    assert collect_sorted(latest_df, *columns) == collect_sorted(
        clusters.dropna(subset="archetype"), *columns
    )


def test_archetype_stream_does_not_fail_with_too_few_cities(market, tmp_path):
    postings(market.spark, {}).write.parquet(str(tmp_path / "inbox"))
    stream_df = read_table_stream(market.spark, "raw_postings", str(tmp_path / "inbox"))
    assert (
        track_archetype_changes(stream_df, market.costs, str(tmp_path / "output"))
        .catch_up()
        .isEmpty()
    )
