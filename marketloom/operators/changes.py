"""Change data capture (CDC) between snapshots of a keyed table, and incremental refresh of derived tables.

A change record holds the key, a ``change_type`` (INSERT, UPDATE or DELETE) and the compared columns in two
structs: ``old``, which is null for an insert, and ``new``, which is null for a delete.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, lit, struct, when


def diff_snapshots(
    before_df: DataFrame,
    after_df: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the changes between two full snapshots. Only ``value_cols`` are compared."""
    old_df = before_df.select(*key, struct(*value_cols).alias("old"))
    new_df = after_df.select(*key, struct(*value_cols).alias("new"))
    return _classify_changes(new_df.join(old_df, list(key), "full"), key)


def diff_batch(
    before_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    value_cols: Sequence[str],
    deletes: Column | None = None,
) -> DataFrame:
    """Return the changes from upserting ``batch_df`` into a snapshot, without building the next snapshot.

    Batch rows that match the ``deletes`` condition are treated as deletes instead of upserts.
    """
    value_struct = struct(*value_cols)
    old_df = before_df.select(*key, value_struct.alias("old"))
    new_df = batch_df.select(
        *key,
        (value_struct if deletes is None else when(~deletes, value_struct)).alias("new")
    )
    return _classify_changes(new_df.join(old_df, list(key), "left"), key)


def _classify_changes(joined_df: DataFrame, key: Sequence[str]) -> DataFrame:
    change_type = (
        when(isnull("old"), "INSERT").when(isnull("new"), "DELETE").otherwise("UPDATE")
    )
    return joined_df.filter("NOT old <=> new").select(
        *key, change_type.alias("change_type"), "old", "new"
    )


def apply_changes(
    snapshot_df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply changes to a snapshot and return its key and compared columns. The operation is idempotent."""
    upserts_df = changes_df.filter("change_type <> 'DELETE'").select(*key, "new.*")
    return (
        snapshot_df.select(*upserts_df.columns)
        .join(changes_df, list(key), "left_anti")
        .unionByName(upserts_df)
    )


def refresh_groups(
    derived_df: DataFrame,
    source_df: DataFrame,
    changed_groups_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Incrementally refresh a derived table by running ``transform`` on only the changed groups of its source.

    The columns of ``changed_groups_df`` form the grouping key, and ``transform`` must process groups independently.
    The result equals ``transform(source_df)``, so a group with no remaining rows is dropped. The ``refreshed``
    column is true for recomputed rows and false for rows carried over.
    """
    group_cols = changed_groups_df.columns
    unchanged_df = derived_df.join(
        changed_groups_df, group_cols, "left_anti"
    ).withColumn("refreshed", lit(False))
    recomputed_df = transform(
        source_df.join(changed_groups_df, group_cols, "left_semi")
    ).withColumn("refreshed", lit(True))
    return recomputed_df.unionByName(unchanged_df)
