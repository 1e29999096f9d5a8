"""Posting dates and calendar periods.

Periods are encoded as consecutive integers, so grouping is cheap and the previous period is a
simple subtraction. They are formatted as labels only after aggregation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_posting_date(column: str = "date_posted") -> Column:
    """Parse a string column as a strict yyyy-MM-dd date, returning null for invalid values."""
    text = F.col(column)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def month_number(date: Column) -> Column:
    """Return the number of months since the start of year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def quarter_number(date: Column) -> Column:
    """Return the number of quarters since the start of year 0."""
    return F.year(date) * 4 + F.quarter(date) - 1


def month_label(month: Column) -> Column:
    """Format a month number as a label, such as `2024-05`."""
    return F.concat(
        _zero_pad(F.floor(month / 12), 4), F.lit("-"), _zero_pad(month % 12 + 1, 2)
    )


def quarter_label(quarter: Column) -> Column:
    """Format a quarter number as a label, such as `2024Q2`."""
    return F.concat(
        _zero_pad(F.floor(quarter / 4), 4), F.lit("Q"), _zero_pad(quarter % 4 + 1, 1)
    )


def period_number(month: Column, grain: Column) -> Column:
    """Return the quarter number if `grain` is `Q`, otherwise the month number."""
    return F.when(grain == "Q", F.floor(month / 3)).otherwise(month)


def period_label(period: Column, grain: Column) -> Column:
    """Format a `period_number` as a month or quarter label."""
    return F.when(grain == "Q", quarter_label(period)).otherwise(month_label(period))


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")
