"""Incrementally update marts from a stream of raw postings.

Postings can arrive months late and must still be counted, so these jobs use no watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.functions.dates import month_label, parse_posting_date
from payatlas.functions.money import to_units
from payatlas.operators.economics import city_economics
from payatlas.operators.locations import EmployerLocations
from payatlas.operators.staging import (
    explode_posting_skills,
    stage_postings,
    filter_valid_rows,
)
from payatlas.operators.tallies import mean_salary, sum_columns
from payatlas.operators.trends import aggregate_by_city_month
from payatlas.schemas import CITY_KEY
from payatlas.sources.merged_table import LoggedTable, MergedTable
from payatlas.storage import materialize
from payatlas.streaming.jobs import (
    LARGE_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    StreamJob,
)
from payatlas.streaming.resends import deduplicate_stream_by_digest


def track_city_economics(raw: DataFrame, costs: DataFrame, output: str) -> StreamJob:
    """Build a job that maintains the cumulative city mart by upserting changed rows per batch."""
    mart = city_economics(stage_postings(raw), costs)
    table = MergedTable(raw.sparkSession, f"{output}/table", mart.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(f"batch-{batch_id}", batch_df, CITY_KEY)

    return StreamJob(
        mart, write_batch, table.read, output, "update", SMALL_STATE_SETTINGS
    )


def track_market_trends(
    raw: DataFrame, locations: EmployerLocations, output: str
) -> StreamJob:
    """Build a job that tracks hiring volume and mean salary by month and city.

    Attributing remote jobs to employer locations needs a second aggregation, which is unsupported
    without a watermark. Each batch is aggregated separately, so the stored table is the only state.
    """
    schema = "month int, city string, postings bigint, jobs bigint, salary_units double"
    table = MergedTable(
        raw.sparkSession, f"{output}/table", schema, F.expr("month div 12")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregates = aggregate_by_city_month(batch_df, locations).drop(
            "rated", "rating_units"
        )
        table.accumulate(f"batch-{batch_id}", aggregates, ["month", "city"])

    def read_trends() -> DataFrame:
        return table.read().select(
            month_label(F.col("month")).alias("month"),
            "city",
            F.col("jobs").alias("hiring_volume"),
            mean_salary().alias("avg_salary"),
        )

    return StreamJob(stage_postings(raw), write_batch, read_trends, output)


def track_skill_demand(raw: DataFrame, output: str, tidy: bool = False) -> StreamJob:
    """Build a job that tracks mentions, mean salary, and first and last posting dates per skill.

    Duplicate rows are ignored, and each batch writes only changed skills. With `tidy`, the job
    deletes its own files after compaction, which can fail concurrent readers of those files.
    """
    schema = "skill string, mentions bigint, salary_units double, first date, last date"
    table = LoggedTable(
        raw.sparkSession, f"{output}/log", schema, ["skill"], _skill_totals
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        mentions = explode_posting_skills(batch_df).select(
            "skill",
            F.lit(1).alias("mentions"),
            to_units("salary_lpa").alias("salary_units"),
            F.col("posted").alias("first"),
            F.col("posted").alias("last"),
        )
        # Replayed batches must still be evaluated so that the query commits its state store.
        table.add(f"batch-{batch_id}", materialize(_skill_totals(mentions)))
        if tidy:
            table.remove_own_superseded()

    def read_demand() -> DataFrame:
        return table.read().select(
            "skill",
            "mentions",
            mean_salary("mentions").alias("avg_salary"),
            F.col("first").alias("first_posted"),
            F.col("last").alias("last_posted"),
        )

    output_cols = (
        "city",
        "salary_lpa",
        "skills_required",
        parse_posting_date().alias("posted"),
    )
    new_postings = deduplicate_stream_by_digest(filter_valid_rows(raw), *output_cols)
    return StreamJob(
        new_postings, write_batch, read_demand, output, "append", LARGE_STATE_SETTINGS
    )


def _skill_totals(mentions: DataFrame) -> DataFrame:
    date_bounds = F.min("first").alias("first"), F.max("last").alias("last")
    return mentions.groupBy("skill").agg(
        *sum_columns("mentions", "salary_units"), *date_bounds
    )
