"""Run the structured data pipeline end to end, from landed responses to validated gold tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull

from marketloom.jobs import job
from marketloom.plans.ingestion.batch import ingest_feed
from marketloom.plans.ingestion.feeds import INCOME, OVERVIEW, PRICES
from marketloom.plans.ingestion.loader import raw_table
from marketloom.plans.layers.bars import latest_bar_versions, standardize_bars
from marketloom.plans.layers.gold import (
    METRICS_TABLE,
    PROFILES_TABLE,
    company_profiles,
    financial_metrics,
)
from marketloom.session import run_concurrently
from marketloom.sources.schemas import ANNUAL, BAR_KEY
from marketloom.sources.warehouse import Warehouse

CLEAN_PRICES_TABLE = "silver/stock_prices"
REJECTED_PRICES_TABLE = "quarantine/rejected_prices"


def build_raw_layer(warehouse: Warehouse, data_dir: str) -> None:
    """Load prices, overviews and income statements concurrently."""
    load_feed = partial(
        ingest_feed, warehouse.spark, data_dir, output_dir=warehouse.root.path
    )
    run_concurrently(
        warehouse.spark,
        *[partial(load_feed, feed) for feed in (PRICES, OVERVIEW, INCOME)],
    )


def build_silver_layer(warehouse: Warehouse) -> None:
    """Clean the published raw prices."""
    # Fetched bars take precedence over bars carried over from the stored table, regardless of timestamps.
    fetched_first = isnull("response_id").asc()
    bars = latest_bar_versions(
        standardize_bars(raw_table(warehouse, PRICES).read()), [fetched_first]
    )
    accepted, rejected = warehouse.table(CLEAN_PRICES_TABLE).stage_with_rejects(
        bars.drop("source_ticker"),
        "reject_reason",
        warehouse.table(REJECTED_PRICES_TABLE),
    )
    accepted.check_key(BAR_KEY).publish()
    rejected.publish()


def build_gold_layer(warehouse: Warehouse) -> None:
    """Build the metrics and profile tables, and publish them only if both pass key validation."""
    reports = raw_table(warehouse, INCOME).read()
    profiles = company_profiles(
        raw_table(warehouse, OVERVIEW).read(),
        warehouse.read(CLEAN_PRICES_TABLE),
        reports,
    )
    staged_versions = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(METRICS_TABLE)
        .stage(financial_metrics(reports))
        .check_key(INCOME.table.key),
        lambda: warehouse.table(PROFILES_TABLE)
        .stage(profiles)
        .check_key(OVERVIEW.table.key),
    )
    for version in staged_versions:
        version.publish()


def build_layers(warehouse: Warehouse, data_dir: str) -> None:
    """Publish the raw, silver and gold layers in order."""
    build_raw_layer(warehouse, data_dir)
    build_silver_layer(warehouse)
    build_gold_layer(warehouse)


@job
def build_all_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the raw, silver and gold layers in order, and return summary metrics for each company.

    Every table is checked for unique, non-null keys before it is published; a failure stops the downstream layers.
    """
    warehouse = Warehouse(spark, output_dir)
    build_layers(warehouse, data_dir)

    symbol = col("ticker").alias("symbol")
    bar_counts = (
        warehouse.read(CLEAN_PRICES_TABLE)
        .groupBy(symbol)
        .agg(count("*").alias("clean_bar_count"))
    )
    annual_metrics = (
        warehouse.read(METRICS_TABLE)
        .filter(col("report_type") == ANNUAL)
        .select(symbol, "fiscal_date_ending", "net_margin", "revenue_growth")
    )
    return (
        warehouse.read(PROFILES_TABLE)
        .join(bar_counts, "symbol", "left")
        .join(annual_metrics, ["symbol", "fiscal_date_ending"], "left")
        .fillna({"clean_bar_count": 0})
        .select(
            *(
                "symbol",
                "company_name",
                "sector",
                "last_trade_date",
                "last_close",
                "clean_bar_count",
            ),
            *("fiscal_date_ending", "total_revenue", "net_margin", "revenue_growth"),
        )
    )
