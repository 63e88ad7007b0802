"""Conform a batch to a table's schema and upsert it by natural key."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, NullType, StructType

from marketloom.operators.joins import MAX_BROADCAST_ROWS

# For each target type, the source types that can be upcast to it without loss.
_NARROWER_TYPES = {
    "smallint": {"tinyint"},
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}
# Maximum number of key ranges broadcast for a large batch. At three numbers each, they total tens of megabytes.
_RANGE_SLOTS = 1_000_000


class SchemaMismatchError(ValueError):
    """A batch's schema is incompatible with its target table."""


def conform_to_schema(batch: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast a batch's columns to the table's schema, matching columns by name.

    Raises ``SchemaMismatchError`` for unknown, missing or duplicate columns and for potentially lossy
    casts, where ``DataFrame.to`` would silently drop, fill or cast.
    """
    batch_types = {field.name: field.dataType for field in batch.schema}
    errors = [
        f"unknown column {name}" for name in batch_types if name not in schema.names
    ]
    errors += [
        f"repeated column {name}"
        for name in batch_types
        if batch.columns.count(name) > 1
    ]
    for field in schema:
        if field.name not in batch_types:
            errors.append(f"missing column {field.name}")
        elif not _is_compatible_type(batch_types[field.name], field.dataType):
            actual = batch_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatchError(
            f"The batch doesn't fit its table: {', '.join(errors)}"
        )
    return batch.to(schema.toNullable())


def _is_compatible_type(source_type: DataType, target_type: DataType) -> bool:
    accepted = {
        target_type.simpleString(),
        *_NARROWER_TYPES.get(target_type.simpleString(), ()),
    }
    return isinstance(source_type, NullType) or source_type.simpleString() in accepted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def upsert(target: DataFrame, batch: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the target with the batch upserted by ``key_cols``. Both must have unique keys.

    A matched row is fully replaced, including by null values. When the batch's keys are few enough for Spark to
    broadcast, the target isn't shuffled at all.
    """
    return (
        target.join(batch.select(*key_cols), list(key_cols), "left_anti")
        .select(*target.columns)
        .unionByName(batch)
    )


def merge_versions(
    target: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
    batch_rows: int,
) -> DataFrame:
    """Upsert with custom conflict resolution: ``deduplicate`` keeps one row per key, from either side.

    The target must have unique keys, and ``batch_rows`` is the batch's row count. Only target rows that may
    match the batch are shuffled. To find them, a small batch broadcasts its keys. A large one broadcasts the date
    range (last key column) of each entity (first key column). With a single-column key, a large
    batch is merged with the entire target.
    """
    if batch_rows <= MAX_BROADCAST_ROWS:
        key_filter, join_on = batch.select(*key_cols), list(key_cols)
    elif len(key_cols) > 1:
        key_filter, join_on = _compute_key_ranges(batch, key_cols[0], key_cols[-1])
    else:
        return deduplicate(target.select(*batch.columns).unionByName(batch))
    matched, unmatched = (
        target.join(broadcast(key_filter), join_on, how)
        for how in ("left_semi", "left_anti")
    )
    return deduplicate(matched.select(*batch.columns).unionByName(batch)).unionByName(
        unmatched
    )


def _compute_key_ranges(
    batch: DataFrame, entity_col: str, range_col: str
) -> tuple[DataFrame, Column]:
    """Return a bounded number of ranges covering the batch's keys, and the join condition that matches rows to them.

    Entities that hash to the same bucket share a range, which can cause false positives but never false negatives.
    """
    bucket = pmod(xxhash64(col(entity_col).cast("string")), _RANGE_SLOTS)
    ranges = batch.groupBy(bucket.alias("_slot")).agg(
        F.min(range_col).alias("_first"), F.max(range_col).alias("_last")
    )
    in_range_or_null = coalesce(
        col(range_col).between(col("_first"), col("_last")), lit(True)
    )
    return ranges, (bucket == col("_slot")) & in_range_or_null


def upsert_with_actions(
    target: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the result of ``upsert`` with a ``merge_action`` column: INSERT, UPDATE or KEEP."""
    values = struct(*[column for column in target.columns if column not in key_cols])
    joined = target.select(*key_cols, values.alias("old")).join(
        batch.select(*key_cols, values.alias("new")), list(key_cols), "full"
    )
    action = (
        when(isnull("new"), "KEEP").when(isnull("old"), "INSERT").otherwise("UPDATE")
    )
    merged = joined.select(
        *key_cols, coalesce("new", "old").alias("winner"), action.alias("merge_action")
    )
    return merged.select(*key_cols, "winner.*", "merge_action")
