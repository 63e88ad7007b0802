"""Change data capture (CDC) and incremental refresh of derived tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, min_by

from marketloom.functions.dates import month_start, utc_midnight
from marketloom.jobs import job
from marketloom.operators.changes import apply_changes, diff_batch, refresh_groups
from marketloom.plans.ingestion.feeds import INCOME
from marketloom.plans.ingestion.records import get_latest_records, read_records
from marketloom.plans.layers.bars import (
    clean_bars,
    latest_bar_versions,
    standardize_bars,
)
from marketloom.plans.layers.gold import METRICS_TABLE, financial_metrics
from marketloom.session import run_concurrently
from marketloom.sources.inputs import read_current, read_input
from marketloom.sources.schemas import (
    AMOUNT_COLUMNS,
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    DEFAULT_CUTOFF,
    MARKET_DATA,
)
from marketloom.sources.scratch import materialize
from marketloom.sources.warehouse import Warehouse

MONTHLY_BARS_TABLE = "gold/monthly_bars"
MONTH_KEY = ("ticker", "month_start")


def with_month(bars: DataFrame) -> DataFrame:
    """Add the ``month_start`` of each bar's trade date."""
    return bars.withColumn("month_start", month_start("trade_date"))


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate cleaned daily bars into one bar per ticker and month."""
    return (
        with_month(bars)
        .groupBy(*MONTH_KEY)
        .agg(
            min_by("open_price", "trade_date").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", "trade_date").alias("close_price"),
            F.sum("volume").alias("volume"),
            count("*").alias("bar_count"),
        )
    )


def compute_bar_changes(snapshot: DataFrame, incremental_rows: DataFrame) -> DataFrame:
    """Compute the changes to a snapshot of cleaned bars from the raw rows loaded since the snapshot."""
    versions = latest_bar_versions(standardize_bars(incremental_rows))
    return diff_batch(
        snapshot,
        versions,
        BAR_KEY,
        BAR_VALUE_COLUMNS,
        deletes=isnotnull("reject_reason"),
    )


def _split_at_cutoff(raw: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("loaded_at") < utc_midnight(cutoff)
    return raw.filter(is_before_cutoff), raw.filter(~is_before_cutoff)


@job
def market_change_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write a change feed of the inserts, updates and deletes in the cleaned price table since ``cutoff``.

    A bar is deleted when its latest version is rejected. Reloading identical values produces no change record.
    """
    initial_rows, incremental_rows = _split_at_cutoff(
        read_input(spark, data_dir, MARKET_DATA), cutoff
    )
    value_columns = [
        col(f"{side}.{column}").alias(f"{side}_{column.removesuffix('_price')}")
        for side in ("old", "new")
        for column in BAR_VALUE_COLUMNS
    ]
    changes = compute_bar_changes(clean_bars(initial_rows), incremental_rows).select(
        *BAR_KEY, "change_type", *value_columns
    )
    return Warehouse(spark, output_dir).write("silver/market_data_changes", changes)


@job
def refresh_monthly_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write the monthly bars as of ``cutoff``, then recompute only the months that have changed since."""
    warehouse = Warehouse(spark, output_dir)
    initial_rows, incremental_rows = _split_at_cutoff(
        read_input(spark, data_dir, MARKET_DATA), cutoff
    )
    snapshot = materialize(clean_bars(initial_rows).drop("loaded_at"))
    monthly_snapshot, changes = run_concurrently(
        spark,
        lambda: warehouse.write(MONTHLY_BARS_TABLE, monthly_bars(snapshot)),
        lambda: materialize(
            compute_bar_changes(snapshot, incremental_rows).drop("old")
        ),
    )
    bars = with_month(apply_changes(snapshot, changes, BAR_KEY))
    changed_months = with_month(changes).select(*MONTH_KEY).distinct()
    return warehouse.write(
        MONTHLY_BARS_TABLE,
        refresh_groups(monthly_snapshot, bars, changed_months, monthly_bars),
    )


@job
def refresh_financial_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write metrics for the stored reports, then recompute them for companies changed by an income statement load.

    All of a company's metrics are recomputed because a restated report also affects the following year's growth.
    """
    warehouse = Warehouse(spark, output_dir)
    key = INCOME.table.key
    stored = read_current(spark, data_dir, INCOME.table)
    fetched = get_latest_records(read_records(spark, data_dir, INCOME), INCOME)
    metrics, changes = run_concurrently(
        spark,
        lambda: warehouse.write(METRICS_TABLE, financial_metrics(stored)),
        lambda: materialize(
            diff_batch(stored, fetched, key, ["reported_currency", *AMOUNT_COLUMNS])
        ),
    )
    reports = apply_changes(stored, changes, key)
    changed_tickers = changes.select("ticker").distinct()
    return warehouse.write(
        METRICS_TABLE,
        refresh_groups(metrics, reports, changed_tickers, financial_metrics),
    )
