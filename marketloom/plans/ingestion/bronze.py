"""Bronze tables containing every fetched version of every record, typed but not deduplicated.

Loads overwrite existing rows, so use these tables to look up earlier versions of a bar, report or observation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketloom.jobs import job
from marketloom.plans.ingestion.feeds import INCOME, INDICATORS, OVERVIEW, PRICES, Feed
from marketloom.plans.ingestion.records import read_records
from marketloom.sources.warehouse import Warehouse


def _write_bronze(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feed: Feed,
    provenance_columns: Sequence[str] = ("response_id",),
) -> DataFrame:
    records_df = read_records(spark, data_dir, feed).select(
        *provenance_columns, *feed.table.data_columns, "fetched_at"
    )
    return Warehouse(spark, output_dir).write(f"bronze/{feed.name}", records_df)


@job
def bronze_price_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all bars from valid price responses."""
    return _write_bronze(spark, data_dir, output_dir, PRICES)


@job
def bronze_company_overviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all valid company snapshots, with both the requested ``entity`` and the returned symbol."""
    return _write_bronze(
        spark, data_dir, output_dir, OVERVIEW, ["response_id", "entity"]
    )


@job
def bronze_income_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all annual and quarterly reports from valid income responses, including those with null keys."""
    return _write_bronze(
        spark, data_dir, output_dir, INCOME, ["response_id", "container", "record_no"]
    )


@job
def bronze_indicator_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all observations from valid indicator responses, including those with null dates."""
    return _write_bronze(
        spark, data_dir, output_dir, INDICATORS, ["response_id", "record_no"]
    )
