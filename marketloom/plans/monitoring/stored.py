"""Duplicate key and ingestion lineage reports for the stored raw tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_distinct, lit

from marketloom.jobs import job
from marketloom.operators.keys import (
    MAX_REPORTED_KEYS,
    get_latest_rows,
    find_duplicate_keys,
)
from marketloom.operators.merge import union_all
from marketloom.operators.ranking import top_per_group
from marketloom.sources.inputs import read_input
from marketloom.sources.schemas import MERGE_TARGETS, RAW_TABLES, KeyedTableSpec

COMMON_KEY = ("entity", "key_date", "report_type")


def common_key(table: KeyedTableSpec) -> list[Column]:
    """Map a raw table's key to the ``COMMON_KEY`` columns, using null for those that don't apply."""
    key_date = col(table.date_column) if table.has_dated_key else lit(None).cast("date")
    report_type = (
        col("report_type") if "report_type" in table.key else lit(None).cast("string")
    )
    return [
        column.alias(name)
        for column, name in zip((col(table.entity), key_date, report_type), COMMON_KEY)
    ]


def table_name_column(table: KeyedTableSpec) -> Column:
    """Return a literal ``table_name`` column that identifies the source table in multi-table reports."""
    return lit(table.name).alias("table_name")


@job
def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate natural keys in each of the four merge targets, with their row counts."""
    keys = union_all(
        read_input(spark, data_dir, table).select(
            table_name_column(table), *common_key(table)
        )
        for table in MERGE_TARGETS
    )
    return find_duplicate_keys(keys, keys.columns)


@job
def duplicate_key_sample(
    spark: SparkSession, data_dir: str, count: int = MAX_REPORTED_KEYS
) -> DataFrame:
    """Return the first ``count`` rows of ``duplicate_keys`` per table, with totals over all its duplicates."""
    duplicates = duplicate_keys(spark, data_dir)
    sort_order = [asc_nulls_last(column) for column in COMMON_KEY]
    sample = top_per_group(duplicates, ["table_name"], sort_order, count, "sample_no")
    totals = duplicates.groupBy("table_name").agg(
        F.count("*").alias("total_keys"),
        F.sum(col("row_count") - 1).alias("surplus_rows"),
    )
    return sample.join(totals, "table_name").select(
        "table_name",
        "sample_no",
        *COMMON_KEY,
        "row_count",
        "total_keys",
        "surplus_rows"
    )


@job
def lineage_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each ingestion run loaded into each raw table, and how many are still current."""
    run_key = ["table_name", "ingestion_id", "source_system", "endpoint_name"]
    loaded_dfs, current_dfs = [], []
    for table in RAW_TABLES:
        df = read_input(spark, data_dir, table).select("*", table_name_column(table))
        loaded_dfs.append(
            df.select(*run_key, col(table.entity).alias("entity"), "loaded_at")
        )
        current_dfs.append(get_latest_rows(df, table.key).select(*run_key))
    load_stats = (
        union_all(loaded_dfs)
        .groupBy(*run_key)
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("entity").alias("entity_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    current_counts = (
        union_all(current_dfs)
        .groupBy(*run_key)
        .agg(F.count("*").alias("current_count"))
    )
    return (
        load_stats.join(current_counts, run_key, "left")
        .fillna({"current_count": 0})
        .select(
            *run_key,
            "row_count",
            "current_count",
            "entity_count",
            "first_loaded_at",
            "last_loaded_at"
        )
    )
