"""Building blocks for daily time series: the trading calendar and exponential smoothing."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    get,
    last,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    when,
    zeroifnull,
)


def build_trading_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Return each distinct ``date_col`` value with its ``day_no``, ``days_left``, ``previous_day`` and ``next_day``.

    Each task partially aggregates its rows into a set of dates before the merge, so the result grows with the
    number of dates rather than the number of rows.
    """
    days = df.agg(sort_array(collect_set(date_col)).alias("days"))
    day_no = col("day_no")
    return days.select("days", posexplode("days").alias("day_no", date_col)).select(
        date_col,
        day_no,
        (size("days") - day_no - 1).alias("days_left"),
        get("days", day_no - 1).alias("previous_day"),
        get("days", day_no + 1).alias("next_day"),
    )


def with_exponential_average(
    df: DataFrame,
    output_col: str,
    value_col: str,
    series_cols: Sequence[str],
    order_col: str,
    span: int,
) -> DataFrame:
    """Add the exponential moving average of ``value_col``, seeded with each series' first value.

    The recurrence ``e[t] = w * x[t] + d * e[t-1]`` can be rewritten as a running sum: divide each term by
    ``d ** t``, sum, and multiply back. That scaling would overflow in a long series, so the sum restarts in
    segments, each carrying over the previous segment's final sum. Older segments are ignored, as their weight
    is below 1e-100.
    """
    if span < 2:
        raise ValueError("The span of an exponential average must be at least 2")
    weight = 2 / (span + 1)
    decay = 1 - weight
    segment_size = int(-100 / math.log10(decay)) + 1

    series_window = Window.partitionBy(*series_cols).orderBy(order_col)
    segment_window = Window.partitionBy(*series_cols, "_stretch").orderBy(order_col)
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    position = col("_position")
    term = when(position == 0, 1.0).otherwise(weight) * col(value_col) / col("_scale")
    segment_total = when(position % segment_size == segment_size - 1, col("_own"))
    carryover = last(segment_total, ignorenulls=True).over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("_position", row_number().over(series_window) - 1)
        .withColumns(
            {
                "_stretch": floor(position / segment_size),
                "_scale": F.pow(lit(decay), position % segment_size),
            }
        )
        .withColumn(
            "_own",
            col("_scale")
            * F.sum(term).over(segment_window.rowsBetween(*running_frame)),
        )
        .withColumn(
            output_col, col("_own") + decay * col("_scale") * zeroifnull(carryover)
        )
        .drop("_position", "_stretch", "_scale", "_own")
    )
