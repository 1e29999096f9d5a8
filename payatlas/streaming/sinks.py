"""An idempotent append sink that tolerates micro-batch replays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payatlas.storage import is_committed, mark_committed, list_subfolders


class BatchLog:
    """An append-only table with one directory per batch. Readers see only committed batches."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write and commit a batch. Committed batches are immutable."""
        batch_dir = f"{self.path}/batch-{batch_id}"
        if is_committed(self.spark, batch_dir):
            # Replayed batches must still be evaluated so that the query commits its state store.
            rows.write.save(format="noop", mode="append")
            return
        rows.write.parquet(batch_dir, "overwrite")
        mark_committed(self.spark, batch_dir)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read all committed batches, or only `batch_id` if given (empty if not committed)."""
        names = (
            list_subfolders(self.spark, self.path)
            if batch_id is None
            else [f"batch-{batch_id}"]
        )
        batch_dirs = (f"{self.path}/{name}" for name in names)
        committed_dirs = [path for path in batch_dirs if is_committed(self.spark, path)]
        return self.spark.read.schema(self.schema).parquet(*committed_dirs)
