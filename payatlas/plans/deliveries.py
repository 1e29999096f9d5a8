"""Tables that ingest postings incrementally, without rereading earlier deliveries.

Each delivery is a batch with its own ID. Ingestion is idempotent: a table skips IDs it has
already processed, so an interrupted delivery can be retried safely.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payatlas.functions.dates import parse_posting_date, quarter_label, quarter_number
from payatlas.functions.money import to_units
from payatlas.operators.ranking import top_k
from payatlas.operators.staging import filter_valid_rows
from payatlas.operators.tallies import mean_salary
from payatlas.schemas import table_schema
from payatlas.sources.merged_table import LoggedTable, MergedTable, delivery_folder_name


class LatestPostings:
    """A table of the latest version of each posting. Rows with a null `job_id` are quarantined.

    Each delivery writes only its own rows, regardless of the table's size or the IDs it updates.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._schema = table_schema("raw_postings")
        self._quarantine = f"{path}/quarantine"
        self.table = LoggedTable(
            spark, f"{path}/log", self._schema, ["job_id"], _get_latest_records
        )

    def add(self, delivery_id: str, raw_df: DataFrame) -> None:
        """Upsert postings by `job_id`. An older version never overwrites a newer one."""
        if self.table.has_delivery(delivery_id):
            return
        null_id_df = raw_df.filter(F.col("job_id").isNull())
        null_id_df.write.parquet(
            f"{self._quarantine}/{delivery_folder_name(delivery_id)}", "overwrite"
        )
        self.table.add(delivery_id, raw_df.dropna(subset="job_id"))

    def read(self) -> DataFrame:
        """Return the latest record for each `job_id`."""
        return self.table.read()

    def quarantined(self) -> DataFrame:
        """Return the rows quarantined for having a null `job_id`."""
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(self._quarantine, recursiveFileLookup=True)


class IndustryTrends:
    """Hiring volume and mean salary per quarter and industry.

    Late-arriving rows update the quarter in which they were posted.
    """

    _KEYS = ("quarter", "industry")

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "quarter int, industry string, "
            "postings bigint, jobs bigint, salary_units double, late_rows bigint"
        )
        self.table = MergedTable(spark, path, schema, locality=F.expr("quarter div 4"))

    def add(self, delivery_id: str, raw_df: DataFrame) -> None:
        """Aggregate a delivery and merge it into the running totals of the affected quarters."""
        valid_df = filter_valid_rows(raw_df).dropna(subset="industry")
        received_quarter = quarter_number(F.col("received_at"))
        totals_df = (
            valid_df.withColumn("quarter", quarter_number(parse_posting_date()))
            .groupBy(*self._KEYS)
            .agg(
                F.count("*").alias("postings"),
                F.count("job_id").alias("jobs"),
                F.sum(to_units("salary_lpa")).alias("salary_units"),
                F.count_if(received_quarter > F.col("quarter")).alias("late_rows"),
            )
        )
        self.table.accumulate(delivery_id, totals_df, self._KEYS)

    def read(self) -> DataFrame:
        """Return current trends. `late_rows` counts rows received after their posting quarter."""
        return self.table.read().select(
            quarter_label(F.col("quarter")).alias("quarter"),
            "industry",
            F.col("jobs").alias("hiring_volume"),
            mean_salary().alias("avg_salary"),
            "late_rows",
        )


def _get_latest_records(rows: DataFrame) -> DataFrame:
    """Deduplicate by `job_id`, keeping the row with the latest `received_at`.

    The remaining columns break ties, so the result does not depend on input order.
    """
    tiebreakers = [
        column for column in rows.columns if column not in ("job_id", "received_at")
    ]
    order_by = [F.desc_nulls_last(column) for column in ("received_at", *tiebreakers)]
    return top_k(rows, ["job_id"], order_by, 1).drop("rank")
