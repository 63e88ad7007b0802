"""Jobs for price bars delivered as typed files rather than API responses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if, desc, isnull

from marketloom.jobs import job
from marketloom.operators.merge import conform_to_schema, upsert_with_actions
from marketloom.operators.ranking import top_per_group
from marketloom.sources.catalog import append_to_table, create_database
from marketloom.sources.inputs import read_current, read_input
from marketloom.sources.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    MARKET_DATA,
    STOCK_PRICES,
)
from marketloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@job
def merge_staged_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest delivered version of each bar into the stored prices and report each key's merge action.

    A delivered bar overwrites the entire stored row, including lineage columns, even if the stored row is newer.
    Each subsequent batch is merged into the previously published table.
    """
    table = Warehouse(spark, output_dir).table("raw/merged_bars")
    target_df = (
        table.read() if table.exists else read_current(spark, data_dir, STOCK_PRICES)
    )
    batch_df = conform_to_schema(
        read_current(spark, data_dir, MARKET_DATA), target_df.schema
    )
    staged_version, merged_df = table.stage_without(
        upsert_with_actions(target_df, batch_df, BAR_KEY), "merge_action"
    )
    staged_version.check_key(BAR_KEY).publish()
    return merged_df


@job
def bulk_append_bars(
    spark: SparkSession, data_dir: str, table_name: str | None = None
) -> DataFrame:
    """Copy the stored prices to a new catalog table, append all delivered bars, and profile it by ticker and source.

    No cleaning or key validation is applied, so the profile's row counts sum to the total of both inputs.
    """
    table_name = table_name or f"{create_database(spark)}.all_bars"
    read_input(spark, data_dir, STOCK_PRICES).write.saveAsTable(
        table_name, format="parquet"
    )
    logger.info(
        "Finished %s",
        append_to_table(read_input(spark, data_dir, MARKET_DATA), table_name),
    )
    return (
        spark.table(table_name)
        .groupBy("ticker", "source_system")
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("trade_date").alias("date_count"),
            count_if(isnull("close_price")).alias("null_close_count"),
            F.sum("volume").alias("total_volume"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


@job
def recent_bars(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the latest ``count`` delivered bars for each ticker, without cleaning them."""
    bars_df = read_current(spark, data_dir, MARKET_DATA).select(
        *BAR_KEY, *BAR_VALUE_COLUMNS
    )
    return top_per_group(bars_df, ["ticker"], [desc("trade_date")], count, "recency")
