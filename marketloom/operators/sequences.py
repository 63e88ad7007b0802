"""Ordered window calculations for groups that are too large for a single task.

A plain window would sort each group in one task, and a heavily polled ticker or a large sector can account for
much of a table. Instead, rows are range-partitioned into similarly sized partitions. Windows run within each range,
and only one summary row per group and range passes through a window over the whole group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from marketloom.operators.joins import join_skewed
from marketloom.sources.scratch import cached, materialize


def _partition_by_range(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    # Range boundaries come from sampling, so materialise the result to give every downstream branch the same ranges.
    with cached(df):
        return materialize(
            df.repartitionByRange(*order_cols).withColumn(
                "_range", spark_partition_id()
            )
        )


def with_prefix_sums(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], **exprs: Column
) -> DataFrame:
    """Add a column for each entry in ``exprs`` with its exclusive prefix sum per group, ordered by ``order_cols``.

    A group's first row gets 0, so summing ``lit(1)`` numbers the rows from 0. Grouping is null-safe,
    and nulls sort first.
    """
    partitioned = _partition_by_range(df, [*group_cols, *order_cols])
    prior_ranges = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_rows = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(*[F.sum(expr).alias(name) for name, expr in exprs.items()])
        .withColumns(
            {name: zeroifnull(F.sum(name).over(prior_ranges)) for name in exprs}
        )
    )
    prefix_sums = {
        name: col(name) + zeroifnull(F.sum(expr).over(prior_rows))
        for name, expr in exprs.items()
    }
    return (
        join_skewed(partitioned, offsets, [*group_cols, "_range"])
        .withColumns(prefix_sums)
        .drop("_range")
    )


def number_runs(
    events: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    tie_break_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``run_no`` and ``next_at`` to each key's events, ordered by ``time_col`` and then ``tie_break_col``.

    ``run_no`` starts at 1 and increments whenever any of ``value_cols`` differs from the previous event. Value and
    key comparisons are null-safe. ``next_at`` is the time of the next event, or null for the last one.
    """
    range_window = Window.partitionBy(*key_cols, "_range").orderBy(
        time_col, tie_break_col
    )
    flagged = (
        _partition_by_range(events, [*key_cols, time_col, tie_break_col])
        .withColumn("_value", struct(*value_cols))
        .withColumn("_changed", col("_value") != lag("_value").over(range_window))
        .withColumn("_next_in_range", lead(time_col).over(range_window))
    )

    sort_key = struct(time_col, tie_break_col)
    range_stats = flagged.groupBy(*key_cols, "_range").agg(
        F.min(time_col).alias("_first_at"),
        min_by("_value", sort_key).alias("_first_value"),
        max_by("_value", sort_key).alias("_last_value"),
        count_if("_changed").alias("_changes"),
    )
    key_window = Window.partitionBy(*key_cols).orderBy("_range")
    starts_new_run = ~col("_first_value").eqNullSafe(
        lag("_last_value").over(key_window)
    )
    boundaries = range_stats.withColumn(
        "_new_runs", starts_new_run.cast("int") + col("_changes")
    ).select(
        *key_cols,
        "_range",
        (F.sum("_new_runs").over(key_window) - col("_changes")).alias("_first_run"),
        lead("_first_at").over(key_window).alias("_next_range_at"),
    )

    with_change_counts = flagged.withColumn(
        "_changes_so_far", count_if("_changed").over(range_window)
    )
    return join_skewed(with_change_counts, boundaries, [*key_cols, "_range"]).select(
        *events.columns,
        (col("_first_run") + col("_changes_so_far")).alias("run_no"),
        coalesce("_next_in_range", "_next_range_at").alias("next_at"),
    )


def with_order_statistics(
    df: DataFrame, group_cols: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Add ``group_size``, the exact ``median``, and the counts of ``smaller`` and ``greater`` values in the group.

    ``value_col`` must not be null. ``id_col`` identifies rows within a group, so that equal values can span ranges.
    """
    partitioned = _partition_by_range(df, [*group_cols, value_col, id_col])
    group_window = Window.partitionBy(*group_cols)
    range_sizes = partitioned.groupBy(*group_cols, "_range").agg(
        count("*").alias("_rows")
    )
    offsets = range_sizes.select(
        *group_cols,
        "_range",
        (F.sum("_rows").over(group_window.orderBy("_range")) - col("_rows")).alias(
            "_before"
        ),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    position = col("_before") + row_number().over(
        Window.partitionBy(*group_cols, "_range").orderBy(value_col)
    )
    ranks = (
        partitioned.join(offsets, [*group_cols, "_range"])
        .withColumn("_place", position)
        .groupBy(*group_cols, value_col, "group_size")
        .agg(
            (F.min("_place") - 1).alias("smaller"),
            (col("group_size") - F.max("_place")).alias("greater"),
        )
    )
    lower_median = F.min(when(col("greater") * 2 <= col("group_size"), col(value_col)))
    upper_median = F.max(when(col("smaller") * 2 <= col("group_size"), col(value_col)))
    medians = ranks.groupBy(*group_cols).agg(
        ((lower_median + upper_median) / 2).alias("median")
    )
    return join_skewed(
        join_skewed(partitioned.drop("_range"), ranks, [*group_cols, value_col]),
        medians,
        group_cols,
    )
