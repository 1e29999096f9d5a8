"""Re-cluster cities as postings arrive and report archetype changes."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.models.archetypes import CITY_FEATURES, city_clusters
from payatlas.models.kmeans import TooFewPointsError
from payatlas.operators.economics import city_economics
from payatlas.operators.joins import join_null_safe
from payatlas.operators.staging import stage_postings
from payatlas.schemas import CITY_KEY
from payatlas.storage import materialize
from payatlas.streaming.jobs import SMALL_STATE_SETTINGS, StreamJob
from payatlas.streaming.sinks import BatchLog

_HISTORY_SCHEMA = (
    "batch_id bigint, city string, location_tier string, previous_archetype string, "
    "archetype string, avg_salary_lpa double, estimated_expenses_lpa double, total_jobs bigint, "
    "avg_company_rating double"
)

logger = logging.getLogger(__name__)


def track_archetype_changes(raw: DataFrame, costs: DataFrame, output: str) -> StreamJob:
    """Build a job that reports one row each time a city's archetype changes between batches.

    A city's initial assignment counts as a change from null. Each row includes the features behind
    the new archetype, and a city's latest row matches the archetype the batch job would assign.
    """
    history = BatchLog(raw.sparkSession, f"{output}/history", _HISTORY_SCHEMA)

    def write_batch(mart: DataFrame, batch_id: int) -> None:
        last_snapshot = history.read(batch_id - 1)
        previous = last_snapshot.select(
            *CITY_KEY, F.col("archetype").alias("previous_archetype")
        )
        current = _with_archetypes(materialize(mart)).select(
            *CITY_KEY, "archetype", *CITY_FEATURES
        )
        joined = join_null_safe(current, previous, CITY_KEY, "left")
        history.append(
            joined.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )

    def read_changes() -> DataFrame:
        return history.read().filter(
            ~F.col("archetype").eqNullSafe(F.col("previous_archetype"))
        )

    mart = city_economics(stage_postings(raw), costs)
    return StreamJob(
        mart, write_batch, read_changes, output, "complete", SMALL_STATE_SETTINGS
    )


def _with_archetypes(mart: DataFrame) -> DataFrame:
    try:
        return city_clusters(mart)
    except TooFewPointsError as error:
        logger.info("No archetypes yet. %s", error)
        return mart.withColumn("archetype", F.lit(None).cast("string"))
