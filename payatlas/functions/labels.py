"""Display formatting and category labels for metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from payatlas.functions.money import round_half_up

# Disposable income thresholds, in LPA, for flagging a city as high (inclusive) or low (exclusive).
HIGH_INCOME = 16.0
LOW_INCOME = 13.5


def count_label(count: Column) -> Column:
    """Format a count with thousands separators: `12,345`."""
    return F.format_number(count, 0)


def money_label(amount: Column) -> Column:
    """Format an amount with two decimal places and its unit: `17.50 LPA`."""
    return F.when(
        amount.isNotNull(), F.format_string("%.2f LPA", round_half_up(amount))
    )


def percent_label(percent: Column) -> Column:
    """Format an absolute percentage to one decimal place: `4.3%`. See `direction` for the sign."""
    return F.when(
        percent.isNotNull(), F.format_string("%.1f%%", round_half_up(F.abs(percent), 1))
    )


def direction(percent: Column) -> Column:
    """Return `above` for a non-negative difference and `below` for a negative one."""
    return F.when(percent >= 0, "above").when(percent < 0, "below")


def income_band(
    income: Column, high: float = HIGH_INCOME, low: float = LOW_INCOME
) -> Column:
    """Classify an income as `high` or `low`, returning null between the thresholds."""
    return F.when(income >= high, "high").when(income < low, "low")
