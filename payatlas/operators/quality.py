"""Data quality checks for ingested data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.functions.dates import parse_posting_date
from payatlas.functions.text import row_digest
from payatlas.operators.tallies import sum_columns


def table_summary(df: DataFrame) -> DataFrame:
    """Return a single row with the table's row count, column count and column names."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.lit(",".join(df.columns)).alias("column_names"),
    )


def posting_quality_report(raw: DataFrame, costs: DataFrame) -> DataFrame:
    """Count the raw rows that fail each quality check. A row may fail several checks.

    Failing rows are either dropped in staging or distort the marts. Counts of duplicate ids and
    rows exclude the first occurrence. The table is scanned once, and rows are shuffled as hashes.
    """
    failure_conditions = {
        "missing_job_id": F.col("job_id").isNull(),
        "missing_salary": F.col("salary_lpa").isNull(),
        "missing_city": F.col("city").isNull(),
        "missing_tier": F.col("location_tier").isNull(),
        "missing_skills": F.coalesce("skills_required", F.lit("")) == "",
        "non_positive_salary": F.col("salary_lpa") <= 0,
        "bad_date": parse_posting_date().isNull(),
        "city_without_costs": F.col("city").isNotNull() & F.col("_has_costs").isNull(),
    }
    joined = raw.join(
        costs.select("city", F.lit(True).alias("_has_costs")), "city", "left"
    )
    failure_counts = [
        F.count_if(condition).alias(name)
        for name, condition in failure_conditions.items()
    ]
    row_count = F.col("total_rows")
    by_hash = joined.groupBy("job_id", row_digest(*raw.columns))
    by_hash = by_hash.agg(F.count("*").alias("total_rows"), *failure_counts)
    check_names = [*failure_conditions, "repeated_row", "repeated_job_id"]
    by_id = by_hash.withColumn("repeated_row", row_count - 1).groupBy("job_id")
    by_id = by_id.agg(*sum_columns("total_rows", *check_names[:-1]))
    by_id = by_id.withColumn(
        "repeated_job_id", F.when(F.col("job_id").isNotNull(), row_count - 1)
    )
    totals = by_id.agg(*sum_columns("total_rows", *check_names)).fillna(0)
    report = totals.unpivot("total_rows", check_names, "check_name", "failing_rows")
    return report.select("check_name", "failing_rows", "total_rows")
