"""Reader for CSV exports with varying column order and count, and possibly multiline records.

A file with quoted line breaks is not splittable, so each file is read by one task. Files with the
same header share a scan.
"""

import csv
import functools
from collections import defaultdict
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payatlas.schemas import EXPORT_TYPES, to_ddl
from payatlas.sources.csv_files import CSV_OPTIONS, NUMBER_FORMATS, parse_field


def read_irregular_csv(
    spark: SparkSession, path: str, known_types: Mapping[str, str] = EXPORT_TYPES
) -> DataFrame:
    """Read all records under `path`, matching columns by lowercased name.

    Columns missing from a file are filled with nulls. A column not in `known_types` is inferred as
    the first of bigint, double and string that fits its values across all files. The read fails on
    a record with the wrong number of fields or a non-numeric value in a known numeric column.
    """
    dfs = [
        _read_as_text(spark, header, files)
        for header, files in _group_files_by_header(spark, path)
    ]
    if not dfs:
        return spark.createDataFrame([], to_ddl(known_types))
    union_by_name = functools.partial(DataFrame.unionByName, allowMissingColumns=True)
    raw_df = functools.reduce(union_by_name, dfs)
    types = {
        name: dtype for name, dtype in known_types.items() if name in raw_df.columns
    }
    types |= _infer_types(raw_df, sorted(set(raw_df.columns) - set(types)))
    return raw_df.select(
        *(_cast_or_fail(name, dtype).alias(name) for name, dtype in types.items())
    )


def _group_files_by_header(
    spark: SparkSession, path: str
) -> list[tuple[str, list[str]]]:
    """Return each distinct header with its file paths, using Spark's existing file listing.

    Files are grouped by a hash of their first line, and the header is then read from one file per
    group. Aggregating the header string itself would force a sort-based aggregation of all lines.
    """
    file_path = F.col("_metadata.file_path")
    row_id = F.monotonically_increasing_id()
    lines = _read_first_block_lines(spark, path).select(
        file_path.alias("file"),
        row_id.alias("place"),
        F.xxhash64("value").alias("digest"),
    )
    header_hashes = lines.groupBy("file").agg(
        F.min_by("digest", "place").alias("digest")
    )
    files_by_header = defaultdict(list)
    for _, files in (
        header_hashes.groupBy("digest").agg(F.collect_list("file")).collect()
    ):
        [header] = (
            _read_first_block_lines(spark, unquote(files[0]))
            .select(F.lower("value"))
            .first()
        )
        files_by_header[header] += files
    return sorted(files_by_header.items())


def _read_first_block_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty lines in the first block of each file."""
    text_df = spark.read.text(path, recursiveFileLookup=True)
    return text_df.filter(
        (F.col("_metadata.file_block_start") == 0) & (F.col("value") != "")
    )


def _read_as_text(spark: SparkSession, header: str, files: list[str]) -> DataFrame:
    [names] = csv.reader([header])
    return spark.read.csv(
        [unquote(file) for file in files],
        schema=to_ddl(dict.fromkeys(names, "string")),
        header=True,
        multiLine=True,
        mode="FAILFAST",
        **CSV_OPTIONS,
    )


def _infer_types(raw_df: DataFrame, names: list[str]) -> dict[str, str]:
    def infer_column_type(name: str) -> Column:
        candidates = (
            F.when(F.count_if(_misfit(name, dtype)) == 0, dtype)
            for dtype in NUMBER_FORMATS
        )
        return F.coalesce(*candidates, F.lit("string"))

    return (
        dict(zip(names, raw_df.agg(*map(infer_column_type, names)).first()))
        if names
        else {}
    )


def _misfit(name: str, dtype: str) -> Column:
    field = F.col(f"`{name}`")
    return parse_field(field, "string").isNotNull() & parse_field(field, dtype).isNull()


def _cast_or_fail(name: str, dtype: str) -> Column:
    field = F.col(f"`{name}`")
    if dtype not in NUMBER_FORMATS:
        return parse_field(field, dtype)
    cast_error = F.raise_error(F.concat(F.lit(f"{name} is not a number: "), field))
    return F.when(_misfit(name, dtype), cast_error).otherwise(parse_field(field, dtype))
