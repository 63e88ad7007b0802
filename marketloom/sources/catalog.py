"""Run caller-supplied SQL and bulk appends against Spark catalog tables."""

import re
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from marketloom.operators.merge import conform_to_schema
from marketloom.sources.inputs import input_location, read_input
from marketloom.sources.schemas import ALL_TABLES
from marketloom.sources.scratch import new_scratch_dir
from marketloom.sources.warehouse import Warehouse

# Temp views and the current database are session-scoped, so access must be serialized across threads.
_SESSION_CATALOG_LOCK = threading.Lock()


def load_sql_tables(
    spark: SparkSession, data_dir: str | None, output_dir: str | None
) -> dict[str, DataFrame]:
    """Load the input tables in ``data_dir`` and the published tables in ``output_dir``, keyed by SQL name.

    A published table such as ``silver/filings`` is exposed as ``silver_filings``. A raw table published by
    ingestion also shadows the input table that it was initialized from.
    """
    inputs = [
        table
        for table in ALL_TABLES
        if data_dir and input_location(spark, data_dir, table).exists()
    ]
    tables = {table.name: read_input(spark, data_dir, table) for table in inputs}
    if output_dir:
        warehouse = Warehouse(spark, output_dir)
        tables |= {
            re.sub(r"\W", "_", name): warehouse.read(name)
            for name in warehouse.table_names()
        }
    return tables | {
        table.name: tables[f"raw_{table.name}"]
        for table in ALL_TABLES
        if f"raw_{table.name}" in tables
    }


@contextmanager
def _temp_views(
    spark: SparkSession, tables: Mapping[str, DataFrame], database: str | None = None
) -> Iterator[None]:
    with _SESSION_CATALOG_LOCK, ExitStack() as stack:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
            stack.callback(spark.catalog.dropTempView, name)
        if database:
            stack.callback(
                spark.catalog.setCurrentDatabase, spark.catalog.currentDatabase()
            )
            spark.catalog.setCurrentDatabase(database)
        yield


def create_database(spark: SparkSession) -> str:
    """Create a database of a new name below ``spark.checkpoint.dir`` and return the name."""
    name = f"marketloom_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {{folder}}",
        folder=new_scratch_dir(spark, "database").path,
    )
    return name


def run_query(
    spark: SparkSession,
    data_dir: str | None,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a SQL query on the tables from ``load_sql_tables``. ``:name`` parameters are bound, never interpolated."""
    with _temp_views(spark, load_sql_tables(spark, data_dir, output_dir)):
        return spark.sql(sql, args=dict(parameters or {}))


def run_statements(
    spark: SparkSession,
    data_dir: str | None,
    statements: Iterable[str],
    database: str | None = None,
    parameters: Mapping[str, Any] | None = None,
    output_dir: str | None = None,
) -> None:
    """Run DDL and DML statements in order, stopping at the first failure.

    Unqualified table names not provided by ``load_sql_tables`` resolve against ``database``.
    """
    with _temp_views(spark, load_sql_tables(spark, data_dir, output_dir), database):
        for number, statement in enumerate(statements, start=1):
            try:
                spark.sql(statement, args=dict(parameters or {}))
            except Exception as error:
                error.add_note(
                    f"Statement {number} failed; the statements after it were not run."
                )
                raise


@dataclass(frozen=True)
class AppendReport:
    """The result of a successful append. A failed append raises an exception instead."""

    table_name: str
    rows_appended: int


def append_to_table(batch: DataFrame, table_name: str) -> AppendReport:
    """Append a batch to an existing table, matching columns by name. Key constraints are not checked."""
    spark = batch.sparkSession
    if not spark.catalog.tableExists(table_name):
        raise LookupError(f"Cannot append to {table_name}: there is no such table")
    observation = Observation()
    conformed = conform_to_schema(batch, spark.table(table_name).schema)
    conformed.observe(observation, count("*").alias("rows")).write.insertInto(
        table_name
    )
    return AppendReport(table_name, observation.get["rows"])
