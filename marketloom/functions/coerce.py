"""Strict casts from JSON field strings to typed values.

Spark's casts are too permissive for market data: they parse ``12d`` as 12, ``NaN`` as a number and
``2024-03`` as a date. Each conversion therefore validates the format first and returns null for
invalid input instead of failing the job.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above every number."""
    return F.abs(value) <= sys.float_info.max


def to_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, or return null."""
    value = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & is_finite(value), value)


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer. Return null for anything else, including ``12.0`` and ``1e3``."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def to_date(text: Column) -> Column:
    """Parse a valid year-month-day date with optional leading zeros, or return null."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def to_type(text: Column, data_type: str) -> Column:
    """Convert a string column to the given SQL type."""
    if data_type == "string":
        return text
    return {"double": to_number, "bigint": to_integer, "date": to_date}[data_type](text)


def default_if_blank(text: Column, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    return when(text != "", text).otherwise(default)


def null_if_missing_label(text: Column) -> Column:
    """Return the sector or industry label, or null if the API sent an empty string or ``"None"``."""
    return when(~text.isin("", "None"), text)
