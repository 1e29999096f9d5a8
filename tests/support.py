"""Helpers for building small tables and for comparing results."""

import csv
import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payatlas.schemas import EXPORT_TYPES, TABLE_TYPES, table_schema

DEFAULT_POSTING = {
    "job_title": "Analyst",
    "company": "Acme",
    "industry": "Retail",
    "city": "Alpha",
    "location_tier": "Tier 1",
    "experience_level": "Junior",
    "work_mode": "Hybrid",
    "salary_lpa": 10.0,
    "company_rating": 4.0,
    "date_posted": "2024-01-15",
    "skills_required": "SQL",
}


def data_folder(scale: str) -> str:
    """Return the shared test data directory for a scale factor such as `sf0.001`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with nulls."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def table(spark: SparkSession, name: str, *rows: dict | Sequence) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return make_df(spark, table_schema(name), rows)


def postings(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Create one raw posting per dict of `DEFAULT_POSTING` overrides, with IDs starting at 1."""
    return table(spark, "raw_postings", *_make_posting_rows(overrides))


def write_export(path: Path, *overrides: dict) -> None:
    """Write a CSV export with one posting per dict of `DEFAULT_POSTING` overrides."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(EXPORT_TYPES))
        writer.writerow({name: name.upper() for name in EXPORT_TYPES})
        writer.writerows(_make_posting_rows(overrides))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_TYPES:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the tables in `data_dir` and return an Arrow table."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over `data_dir`."""
    assert_same_table(actual.toArrow(), run_duckdb_query(sql, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same column names, types and rows, ignoring row order."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables match, ignoring row order and floating-point summation error."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, wanted in zip(_ordered_rows(actual), _ordered_rows(expected)):
        assert row == wanted or all(
            map(_is_close, row, wanted)
        ), f"{row} is not {wanted}"


def _make_posting_rows(overrides: Iterable[dict]) -> list[dict]:
    return [
        {"job_id": i, **DEFAULT_POSTING, **override}
        for i, override in enumerate(overrides, 1)
    ]


def _column_types(arrow_table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in arrow_table.schema
    ]


def _ordered_rows(arrow_table: pa.Table) -> list[tuple]:
    doubles_last = sorted(
        arrow_table.columns, key=lambda column: pa.types.is_floating(column.type)
    )
    return sorted(zip(*(column.to_pylist() for column in doubles_last)), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    rounded = (round(value, 7) if isinstance(value, float) else value for value in row)
    return [(value is not None, value) for value in rounded]


def _is_close(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return value == wanted
