"""Incrementally ingest CSV exports as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from payatlas.sources.csv_files import (
    ExportLines,
    accepted_and_rejected,
    accepted_postings,
    rejected_lines,
)
from payatlas.streaming.jobs import StreamJob, file_stream_reader
from payatlas.streaming.sinks import BatchLog


def ingest_exports(
    spark: SparkSession, input_dir: str, output: str, files_per_batch: int | None = None
) -> StreamJob:
    """Build a job that appends valid rows to `output/raw` and rejects to `output/quarantine`.

    Each file is ingested once. Duplicate lines within or across files are preserved. A header
    mismatch fails the job before the batch is written; the file must be fixed before it can resume.
    """
    parsed = ExportLines.of_text(
        file_stream_reader(spark, files_per_batch).text(input_dir)
    ).parsed()
    raw_sink = BatchLog(spark, f"{output}/raw", accepted_postings(parsed).schema)
    quarantine_sink = BatchLog(
        spark, f"{output}/quarantine", rejected_lines(parsed).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with accepted_and_rejected(batch_df) as (accepted, rejected):
            raw_sink.append(accepted, batch_id)
            quarantine_sink.append(rejected, batch_id)

    return StreamJob(parsed, write_batch, raw_sink.read, output)
