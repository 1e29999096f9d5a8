"""Readers for CSV exports of postings and the cost-of-living CSV file.

Exports are read as text lines and then parsed, because Spark's CSV reader silently repairs a line
truncated inside a quoted field and supports only one null marker. Records never span multiple
lines, so large files can be split across tasks.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payatlas.functions.literals import typed_literal
from payatlas.schemas import EXPORT_TYPES, to_ddl, table_schema

# Field values treated as null, whether quoted or not.
MISSING_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
# Stricter than Spark's casts, which also accept surrounding whitespace, `Infinity` and `1d`.
NUMBER_FORMATS = {
    "bigint": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
}
_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"'
# Quotes inside a quoted field are escaped by doubling; a backslash is a literal character.
CSV_OPTIONS = {"escape": '"'}
# Corrupt record column, which holds the raw line when it has too few or too many fields.
_TYPE_MISMATCH_COLUMN = "_misfit"
# `fault` values for header lines: columns in the expected order, or in a different order.
_HEADER = "repeated header"
_OTHER_HEADER = "header in another order"


class HeaderError(ValueError):
    """An export's header does not match the schema, so values would load into the wrong columns."""


@dataclass(frozen=True)
class ExportLines:
    """Raw (file_name, line_text) rows of posting exports, with the exports' column types."""

    lines: DataFrame
    types: Mapping[str, str]

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, types: Mapping[str, str] | None = None
    ) -> Self:
        """Read all files under `path`, which must have the same columns.

        If `types` is omitted, column names come from the first header, lowercased. Known columns
        get their declared type, and any others are read as strings.
        """
        text_df = spark.read.text(path, recursiveFileLookup=True)
        if types is None:
            first_blocks = text_df.filter(F.col("_metadata.file_block_start") == 0)
            header_row = first_blocks.select(parse_header(F.col("value"))).first()
            names = header_row[0] if header_row else EXPORT_TYPES
            types = {name: EXPORT_TYPES.get(name, "string") for name in names}
        return cls.of_text(text_df, types)

    @classmethod
    def of_text(
        cls, text_df: DataFrame, types: Mapping[str, str] = EXPORT_TYPES
    ) -> Self:
        """Create an instance from a batch or streaming text source, dropping empty lines."""
        line = F.col("line_text")
        lines = text_df.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("value").alias("line_text"),
        )
        return cls(lines.filter(line != ""), types)

    def header_fault(self) -> Column:
        """Classify a line as an expected or reordered header; null for all other lines."""
        line = F.col("line_text")
        expected = typed_literal(list(self.types), "array<string>")
        min_len = len(",".join(self.types).encode())
        names = parse_header(line)
        length_ok = F.octet_length(line).between(
            min_len, min_len + len('""') * len(self.types)
        )
        fault = F.when(length_ok & (names == expected), _HEADER)
        is_reordered = F.sort_array(names) == F.sort_array(expected)
        return fault.when(length_ok & is_reordered, _OTHER_HEADER)

    def parsed(self) -> DataFrame:
        """Parse each line into a typed `posting` struct and a `fault`, which is null if valid.

        Missing trailing fields are null, and whitespace is not trimmed.
        """
        line = F.col("line_text")
        schema = to_ddl(dict.fromkeys([*self.types, _TYPE_MISMATCH_COLUMN], "string"))
        fields = F.from_csv(
            line,
            schema,
            {**CSV_OPTIONS, "columnNameOfCorruptRecord": _TYPE_MISMATCH_COLUMN},
        )
        # The explode stops the optimizer from inlining `from_csv` into every condition on a field.
        fields_df = self.lines.withColumn("fields", F.explode_outer(F.array(fields)))

        comma_count = _count_occurrences(
            F.regexp_replace(F.col("fields")[_TYPE_MISMATCH_COLUMN], _QUOTED_FIELD, ""),
            ",",
        )
        fault = self.header_fault().when(
            _count_occurrences(line, '"') % 2 == 1, "unbalanced quotes"
        )
        fault = fault.when(comma_count >= len(self.types), "too many fields")
        values = []
        for name, dtype in self.types.items():
            field = F.col("fields")[name]
            value = parse_field(field, dtype)
            if dtype in NUMBER_FORMATS:
                is_non_numeric = (
                    value.isNull() & parse_field(field, "string").isNotNull()
                )
                fault = fault.when(is_non_numeric, f"{name} is not a number")
            values.append(value.alias(name))
        return fields_df.withColumns(
            {"posting": F.struct(*values), "fault": fault}
        ).drop("fields")


def parse_field(field: Column, dtype: str) -> Column:
    """Parse a field as a string, bigint or finite double; null if it is missing or invalid."""
    if dtype not in NUMBER_FORMATS:
        return F.when(
            ~F.array_contains(typed_literal(MISSING_VALUES, "array<string>"), field),
            field,
        )
    number = field.try_cast(dtype)
    is_finite = F.abs(number.cast("double")) < float("inf")
    return F.when(field.rlike(NUMBER_FORMATS[dtype]) & is_finite, number)


@contextmanager
def accepted_and_rejected(parsed: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Validate all headers, then yield the accepted postings and the rejected lines.

    The output of `ExportLines.parsed` is cached within the context, so it is parsed only once.
    """
    # The explode ensures that `fault` is evaluated once, even though it is used twice.
    evaluated = parsed.withColumn("fault", F.explode_outer(F.array("fault")))
    cached = evaluated.withColumn(
        "line_text", F.when(F.col("fault").isNotNull(), F.col("line_text"))
    )
    cached.persist()
    try:
        validate_headers(cached)
        yield accepted_postings(cached), rejected_lines(cached)
    finally:
        cached.unpersist()


def validate_headers(lines: DataFrame) -> None:
    """Raise `HeaderError` if `fault` shows a file's expected header is missing or reordered."""
    fault = F.col("fault")
    is_invalid = (F.count_if(fault == _HEADER) == 0) | (
        F.count_if(fault == _OTHER_HEADER) > 0
    )
    header_checks = lines.groupBy("file_name").agg(is_invalid.alias("is_wrong"))
    if invalid := header_checks.filter("is_wrong").first():
        raise HeaderError(
            f"The header of {invalid.file_name} does not name the expected columns."
        )


def accepted_postings(parsed: DataFrame) -> DataFrame:
    """Return the raw postings from the valid lines of `ExportLines.parsed`."""
    return parsed.filter(F.col("fault").isNull()).select("posting.*")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return raw rejected lines with their file name and fault, excluding one header per file."""
    lines = parsed.select("file_name", "line_text", "fault")
    row_number = F.row_number().over(
        Window.partitionBy("file_name").orderBy("line_text")
    )
    headers = lines.filter(F.col("fault") == _HEADER).withColumn("turn", row_number)
    return lines.filter(F.col("fault") != _HEADER).union(
        headers.filter("turn > 1").drop("turn")
    )


def read_postings_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read raw postings from the exports under `path`, dropping rejected lines."""
    exports = ExportLines.read(spark, path, types)
    validate_headers(exports.lines.withColumn("fault", exports.header_fault()))
    return accepted_postings(exports.parsed())


def read_costs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the city costs CSV, failing on a malformed row or a header mismatch (ignoring case)."""
    return spark.read.csv(
        path,
        schema=table_schema("city_costs"),
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        # Use a null marker that never occurs, so only unquoted empty fields are read as null.
        nullValue="\0",
        **CSV_OPTIONS,
    )


def parse_header(line: Column) -> Column:
    """Split a header line into lowercased column names."""
    return F.split(F.lower(F.replace(line, F.lit('"'))), ",")


def load_report(numbered_lines: DataFrame) -> DataFrame:
    """Report each file's columns and its counts of data lines, rejected lines and loaded rows.

    The input has one (file_name, line_no, line_text) row per line, and line 1 is the header.
    """
    line = F.col("line_text")
    is_header = F.col("line_no") == 1
    names = parse_header(line)
    headers = numbered_lines.filter(is_header).select(
        "file_name",
        F.array_size(names).alias("column_count"),
        F.array_join(names, ",").alias("column_names"),
    )
    data_lines = ExportLines(
        numbered_lines.filter(~is_header & (line != "")), EXPORT_TYPES
    )
    counts = (
        data_lines.parsed()
        .groupBy("file_name")
        .agg(F.count("*").alias("data_lines"), F.count("fault").alias("rejected_lines"))
    )
    report = headers.join(counts, "file_name", "left").fillna(0)
    return report.withColumn("row_count", F.col("data_lines") - F.col("rejected_lines"))


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))
