"""Sums, means and rounding that are unaffected by row order and floating-point error.

Summing decimal fractions as doubles gives slightly different totals depending on partitioning,
enough to change a rounded mean or a rank. Amounts are therefore summed in whole currency units.
Doubles represent these sums exactly up to 2**53 and, unlike integers, do not overflow beyond it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNITS_PER_LPA = 100_000.0
# Differences smaller than this are treated as floating-point error.
TOLERANCE = 1e-9
# Decimal precision used to detect rounding ties.
_TRUSTED_DECIMAL_PLACES = 12


def to_units(column: str) -> Column:
    """Convert LPA amounts to currency units, preserving any fraction of a unit."""
    scaled = f"`{column}` * {UNITS_PER_LPA}"
    return F.expr(
        f"if(rint({scaled}) / {UNITS_PER_LPA} = `{column}`, rint({scaled}), {scaled})"
    )


def mean_of_units(total_units: Column, count: Column) -> Column:
    """Compute the mean in LPA from a sum and count of `to_units` values; null if the count is 0."""
    return F.try_divide(total_units, count * UNITS_PER_LPA)


def exact_mean(column: str) -> Column:
    """Aggregate a column's non-null values into a mean that is independent of row order."""
    return mean_of_units(F.sum(to_units(column)), F.count(column))


def round_half_up(value: Column, places: int = 2) -> Column:
    """Apply decimal rounding with ties away from zero: 15.125 gives 15.13 and 1.005 gives 1.01."""
    magnitude = F.floor(F.abs(_shift_decimal(value, places)) + 0.5)
    # Adding zero normalizes -0.0 to 0.0.
    return F.signum(value) * magnitude / 10.0**places + 0.0


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round like NumPy after removing float error: 15.125 gives 15.12 and 1.015 gives 1.01.

    The double nearest to the decimal value is scaled in binary, and ties round to even.
    """
    return F.rint(_shift_decimal(value, 0) * 10.0**places) / 10.0**places + 0.0


def rounded_sort_key(value: Column) -> Column:
    """Return a sort key that treats values equal to nine decimal places as ties."""
    return F.rint(value / TOLERANCE)


def difference(value: Column, other: Column | float) -> Column:
    """Return `value - other`, or exactly zero if the difference is within `TOLERANCE`."""
    delta = value - other
    return F.when(F.abs(delta) < TOLERANCE, 0.0).otherwise(delta)


def percent_difference(value: Column, base: Column) -> Column:
    """Return the percentage difference of `value` relative to `base`; null if `base` is zero."""
    return F.try_divide(100.0 * difference(value, base), base)


def _shift_decimal(value: Column, places: int) -> Column:
    return F.rint(value * 10.0**_TRUSTED_DECIMAL_PLACES) / 10.0 ** (
        _TRUSTED_DECIMAL_PLACES - places
    )
