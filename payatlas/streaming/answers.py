"""Streaming inference on deduplicated requests using pretrained models."""

from pyspark.sql import DataFrame

from payatlas.models.salary import SalaryModel
from payatlas.operators.recommendations import CityRecommender
from payatlas.schemas import PROFILE_COLUMNS, to_ddl
from payatlas.storage import materialize
from payatlas.streaming.jobs import LARGE_STATE_SETTINGS, StreamJob
from payatlas.streaming.resends import deduplicate_stream
from payatlas.streaming.sinks import BatchLog

_RECOMMENDATION_TYPES = {
    "request_id": "bigint",
    "rank": "int",
    "city": "string",
    "predicted_salary": "double",
    "expenses": "double",
    "expected_savings": "double",
    "match_score": "double",
}


def serve_salary_requests(
    requests: DataFrame, model: SalaryModel, output: str
) -> StreamJob:
    """Build a job that writes each distinct request's profile and predicted salary."""
    predictions = model.transform(
        deduplicate_stream(requests.select("request_id", *PROFILE_COLUMNS))
    )
    sink = BatchLog(requests.sparkSession, f"{output}/answers", predictions.schema)
    return StreamJob(
        predictions, sink.append, sink.read, output, "update", LARGE_STATE_SETTINGS
    )


def serve_city_requests(
    requests: DataFrame, recommender: CityRecommender, output: str
) -> StreamJob:
    """Build a job that writes the top three city recommendations for each distinct request."""
    sink = BatchLog(
        requests.sparkSession, f"{output}/answers", to_ddl(_RECOMMENDATION_TYPES)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        recommendations = recommender.recommend(materialize(batch_df))
        sink.append(recommendations.select(*_RECOMMENDATION_TYPES), batch_id)

    new_requests = deduplicate_stream(requests.drop("requested_at"))
    return StreamJob(
        new_requests, write_batch, sink.read, output, "update", LARGE_STATE_SETTINGS
    )
