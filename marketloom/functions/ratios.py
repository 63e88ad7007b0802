"""Ratios that return null instead of a misleading value when the denominator is zero or negative."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when


def ratio_to_positive(value: Column, base: Column) -> Column:
    """Return ``value / base`` if ``base`` is positive, otherwise null."""
    return when(base > 0, try_divide(value, base))


def growth(value: Column, base: Column) -> Column:
    """Return the relative change from ``base`` to ``value`` if ``base`` is positive, otherwise null."""
    return ratio_to_positive(value, base) - 1
