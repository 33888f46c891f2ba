"""Ratios of exact totals, using a single double-precision division. Undefined results are null."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide


def _to_double(column: Column | str) -> Column:
    return (col(column) if isinstance(column, str) else column).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if either is null or the denominator is 0."""
    return try_divide(_to_double(numerator), _to_double(denominator))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage, or null if either input is null or the denominator is 0."""
    return ratio(_to_double(numerator) * 100, denominator)
