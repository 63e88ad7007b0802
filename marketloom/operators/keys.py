"""Deduplication and validation by natural key."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, when

from marketloom.operators.joins import join_skewed
from marketloom.operators.ranking import top_per_group
from marketloom.sources.scratch import materialize

# Maximum number of invalid keys listed in a failure report.
MAX_REPORTED_KEYS = 10


class KeyViolationError(ValueError):
    """Raised when a table about to be published has a duplicate key or a null in a key column."""


def has_null(key: Sequence[str]) -> Column:
    """Return a condition that is true when any key column is null."""
    return reduce(or_, (isnull(column) for column in key))


def first_per_key(
    df: DataFrame, key: Sequence[Column | str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key in the given order. Each task shuffles at most one row per key."""
    return top_per_group(df, key, order_by, 1, "_place").drop("_place")


def get_latest_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate to the most recently loaded row for each key. Rows with a null in the key are dropped."""
    return first_per_key(df.filter(~has_null(key)), key, desc("loaded_at"))


def get_superseded_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows that ``get_latest_rows`` drops, with a ``reason``. ``dropped_copies`` counts identical rows."""
    affected_keys_df = (
        df.groupBy(*key)
        .agg(count("*").alias("_rows"), F.max("loaded_at").alias("_newest"))
        .filter((col("_rows") > 1) | has_null(key))
    )
    # The affected keys are usually few. Materialising them tells Spark their size, so it can avoid shuffling the whole table.
    row_counts_df = (
        join_skewed(df, materialize(affected_keys_df), key)
        .groupBy(*df.columns, "_newest")
        .count()
    )
    is_latest = (col("loaded_at") == col("_newest")) & ~has_null(key)
    return row_counts_df.select(
        *df.columns,
        when(has_null(key), "NULL_KEY").otherwise("REPEATED_KEY").alias("reason"),
        (col("count") - is_latest.cast("int")).alias("dropped_copies"),
    ).filter("dropped_copies > 0")


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``. Nulls are treated as equal."""
    return df.groupBy(*key).agg(count("*").alias("row_count")).filter("row_count > 1")


def require_valid_key(df: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise ``KeyViolationError``, listing a few examples, if any key is duplicated or contains a null."""
    key_counts_df = df.groupBy(*key).agg(count("*").alias("row_count"))
    violations = (
        key_counts_df.filter((col("row_count") > 1) | has_null(key))
        .orderBy(*key)
        .take(MAX_REPORTED_KEYS)
    )
    if violations:
        examples = "; ".join(str(violation.asDict()) for violation in violations)
        raise KeyViolationError(
            f"{table_name} has repeated or incomplete keys, such as: {examples}"
        )
