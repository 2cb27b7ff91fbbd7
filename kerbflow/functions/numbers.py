"""Rounding and comparison helpers that tolerate floating-point error.

The mean of 10.01 and 10.02 is exactly 10.015, but a floating-point mean can be slightly higher or
lower depending on summation order. Without a tolerance, rounded values and band labels would
change with the partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tolerance is relative to the value, clamped between an absolute minimum and maximum.
_RELATIVE_TOLERANCE = 1e-12
_MIN_TOLERANCE = 1e-10
_MAX_TOLERANCE = 1e-5

# SQL function definitions of `rounded` and `at_least`, for views stored as SQL text.
SQL_FUNCTIONS = {
    "rounded": (
        "(value DOUBLE) RETURNS DOUBLE RETURN round(value + signum(value) * "
        f"least(greatest(abs(value) * {_RELATIVE_TOLERANCE}, {_MIN_TOLERANCE}), {_MAX_TOLERANCE}), 2)"
    ),
    "at_least": (
        f"(value DOUBLE, threshold DOUBLE) RETURNS BOOLEAN RETURN value >= threshold - {_MIN_TOLERANCE}"
    ),
}


def rounded(value: Column, digits: int = 2) -> Column:
    """Round half away from zero to ``digits`` decimals, allowing for floating-point error."""
    tolerance = F.least(
        F.greatest(F.abs(value) * _RELATIVE_TOLERANCE, F.lit(_MIN_TOLERANCE)),
        F.lit(_MAX_TOLERANCE),
    )
    return F.round(value + F.signum(value) * tolerance, digits)


def rounded_mean(column: str, digits: int = 2) -> Column:
    """Return the mean of a column's non-null values, rounded for display."""
    return rounded(F.avg(column), digits)


def at_least(value: Column, threshold: float) -> Column:
    """Check ``value >= threshold`` within floating-point tolerance."""
    return value >= threshold - _MIN_TOLERANCE


def at_most(value: Column, threshold: float) -> Column:
    """Check ``value <= threshold`` within floating-point tolerance."""
    return value <= threshold + _MIN_TOLERANCE


def lift_pct(value: str, baseline: str) -> Column:
    """Return the percentage lift over ``baseline``, or null if the baseline is zero or null."""
    return F.try_divide(100 * (F.col(value) - F.col(baseline)), F.col(baseline))


def percentile_rank(size: Column, percentile: int) -> Column:
    """Return the 1-based nearest rank of ``percentile`` among ``size`` ascending values."""
    return F.ceil(size * percentile / 100).cast("int")


def plain_text(number: Column) -> Column:
    """Format a double in its shortest non-scientific form: ``12.0``, ``3.25``, ``25000000.0``."""
    text = number.cast("string")
    padded = number.try_cast("decimal(38,20)").cast("string")
    expanded = F.regexp_replace(padded, r"(?<=\d)0+$", "")
    # The JVM switches to scientific notation outside this range.
    has_exponent = (F.abs(number) >= 1e7) | ((F.abs(number) < 1e-3) & (number != 0))
    return F.when(
        has_exponent & (expanded.cast("double") == number), expanded
    ).otherwise(text)
