"""Shared source readers, state store settings and query startup for streaming jobs."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from payatlas.schemas import table_schema

# For unbounded state: store it off-heap in RocksDB and checkpoint incrementally via the changelog.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# For one state row per city: use few partitions, as even empty ones write files every batch.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with a micro-batch writer (`store`) and a result reader (`read`).

    The checkpoint and results both live under `output`. Restarting with the same directory
    resumes without data loss or duplicates. `settings` overrides Spark config for this job only.
    """

    stream: DataFrame
    store: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    output: str
    mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` (e.g. `1 minute`), or else `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.stream.writeStream.outputMode(self.mode).foreachBatch(self.store)
        with _temporary_settings(self.stream.sparkSession, self.settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.output}/progress"
            )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the stored result."""
        self.start().awaitTermination()
        return self.read()


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that discovers files recursively, regardless of their age."""
    # By default, Spark silently skips files more than a week older than the latest it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession, table: str, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the declared schema of an input table."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(table_schema(table))
        .parquet(input_dir)
    )


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config. A streaming query keeps the config it started with."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
