"""Date and timestamp helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    month,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    year,
)

_MICROS_PER_HOUR = 3_600_000_000


def utc_midnight(day: date) -> Column:
    """Return midnight UTC on ``day`` as a timestamp literal, which allows Parquet predicate pushdown."""
    return lit(datetime.combine(day, time.min, UTC))


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, _MICROS_PER_HOUR))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return a month index counted from year 0, for range window frames with a lookback in months."""
    return year(date_col) * 12 + month(date_col)


def quarter_cycle(date_col: Column | str) -> Column:
    """Return the month's quarterly cycle (0-2). Months that are 3, 6 or 9 apart share a cycle."""
    return pmod(month(date_col), 3)
