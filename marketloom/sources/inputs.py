"""Read input tables stored as ``<name>.parquet`` files or directories under a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.keys import get_latest_rows
from marketloom.sources.files import Location
from marketloom.sources.schemas import KeyedTableSpec, TableSpec

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def input_location(spark: SparkSession, data_dir: str, table: TableSpec) -> Location:
    """Return the location of a table in ``data_dir``."""
    return Location(spark, data_dir) / f"{table.name}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, table: TableSpec, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Set ``spread`` for jobs with expensive per-row processing. It repartitions tables that are too small for Spark
    to split across all cores; larger tables are never shuffled.
    """
    location = input_location(spark, data_dir, table)
    df = spark.read.schema(table.ddl).parquet(location.path)
    parallelism = spark.sparkContext.defaultParallelism
    if spread and location.is_smaller_than(parallelism * _MIN_SPLIT_BYTES // 2):
        return df.repartition(parallelism, next(iter(table.columns)))
    return df


def read_current(
    spark: SparkSession, data_dir: str, table: KeyedTableSpec
) -> DataFrame:
    """Read a raw table and return the latest row for each key."""
    return get_latest_rows(read_input(spark, data_dir, table), table.key)
