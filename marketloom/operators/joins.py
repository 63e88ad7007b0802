"""Helpers for broadcast, skewed and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, last, struct

# Row limit for broadcasting narrow tables, such as key sets. It keeps the broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row ``count`` is within the limit; larger ones are shuffled."""
    return broadcast(df) if count <= MAX_BROADCAST_ROWS else df


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the lookup if it is small, and otherwise splits skewed partitions
    across tasks. AQE skips the split when an aggregation before or after the join shares the join's
    partitioning, which is typical for a lookup that was just grouped by the join key. Null-safe equality
    gives the join its own partitioning, so the split always remains possible.
    """
    aliases = {column: f"_lookup_{column}" for column in key}
    join_conditions = [
        col(column).eqNullSafe(col(alias)) for column, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def join_by_day(df: DataFrame, daily_df: DataFrame, day: str) -> DataFrame:
    """Left join a table that has at most one row per ``day``. Unmatched rows get nulls.

    A daily table has at most 36,525 rows per century, regardless of the size of its source data. Spark
    can't infer that and would shuffle ``df`` by day, so the table is broadcast explicitly.
    """
    return df.join(broadcast(daily_df), day, "left")


def join_as_of(
    df: DataFrame,
    history_df: DataFrame,
    key: Sequence[str],
    day: str,
    valid_from_col: str,
) -> DataFrame:
    """Join each row to the latest ``history_df`` record for its key with ``valid_from_col`` on or before its ``day``.

    Unmatched rows get nulls. Both sides are unioned and forward-filled in one sorted pass, which avoids
    join fan-out. Each side should have at most one row per key and day, which also bounds the size of
    each window partition by the date range.
    """
    value_cols = [
        column for column in history_df.columns if column not in (*key, valid_from_col)
    ]
    changes_df = history_df.select(
        *key, col(valid_from_col).alias(day), struct(*value_cols).alias("_change")
    )
    timeline_df = df.unionByName(changes_df, allowMissingColumns=True)
    is_left_row = col("_change").isNull()
    fill_window = (
        Window.partitionBy(*key)
        .orderBy(day, is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = timeline_df.withColumn(
        "_in_force", last("_change", ignorenulls=True).over(fill_window)
    )
    return filled_df.filter(is_left_row).select(*df.columns, "_in_force.*")
