"""Stream raw bars into the cleaned bars, monthly bars and latest quotes tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, trunc, when
from pyspark.sql.streaming import StreamingQuery

from marketloom.functions.ratios import growth
from marketloom.jobs import job
from marketloom.operators.changes import refresh_groups
from marketloom.operators.keys import get_latest_rows
from marketloom.operators.merge import merge_versions, union_all
from marketloom.operators.ranking import top_per_group
from marketloom.plans.layers.bars import (
    CLEAN_COLUMNS,
    latest_bar_versions,
    standardize_bars,
)
from marketloom.plans.layers.refresh import MONTH_KEY, monthly_bars, with_month
from marketloom.sources.schemas import BAR_KEY, MARKET_DATA
from marketloom.sources.warehouse import Warehouse
from marketloom.streaming.arrivals import FileStream, open_file_stream

CLEAN_BARS_TABLE = "silver/live_market_data"
REJECTED_BARS_TABLE = "quarantine/live_rejected_bars"
MONTHLY_BARS_TABLE = "gold/live_monthly_bars"
QUOTES_TABLE = "gold/latest_quotes"
_QUOTE_COLUMNS = (*BAR_KEY, "close_price", "volume", "loaded_at")


def upsert_bars(raw_bars: DataFrame, warehouse: Warehouse) -> None:
    """Upsert raw bars into the cleaned table and recompute the affected ticker-months.

    Quarantined rows are included in the merge as tombstones, so a late-arriving older version can't restore
    a rejected bar. Only keys in the batch are ranked, and only the partitions (by quarter and ticker bucket)
    that contain them are rewritten.
    """
    quarter = trunc("trade_date", "quarter")
    target, quarantine = (
        warehouse.table(name, "ticker", quarter)
        for name in (CLEAN_BARS_TABLE, REJECTED_BARS_TABLE)
    )
    monthly_table = warehouse.table(
        MONTHLY_BARS_TABLE, "ticker", trunc("month_start", "quarter")
    )
    null_reason = lit(None).cast("string").alias("reject_reason")
    incoming = standardize_bars(raw_bars).select(
        *CLEAN_COLUMNS, "source_ticker", null_reason
    )
    partitions, row_count = target.partitions_of(incoming)

    if quarantine.exists:
        existing = union_all(
            [
                target.read(partitions).select("*", null_reason),
                quarantine.read(partitions),
            ]
        )
        latest_bars = merge_versions(
            existing, incoming, BAR_KEY, latest_bar_versions, row_count
        )
    else:
        latest_bars = latest_bar_versions(incoming)
    for staged in target.stage_with_rejects(
        latest_bars, "reject_reason", quarantine, partitions
    ):
        staged.publish()

    bars = with_month(warehouse.table(CLEAN_BARS_TABLE).read(partitions))
    if monthly_table.exists:
        affected_keys = with_month(incoming).select(*MONTH_KEY).distinct()
        monthly_df = refresh_groups(
            monthly_table.read(partitions), bars, affected_keys, monthly_bars
        ).drop("refreshed")
    else:
        monthly_df = monthly_bars(bars)
    monthly_table.stage(monthly_df, partitions).publish()


def start_monthly_bars(stream: FileStream, warehouse: Warehouse) -> StreamingQuery:
    """Start the query that updates the cleaned, quarantined and monthly bars."""
    return stream.start(
        stream.read(MARKET_DATA.ddl).select(*CLEAN_COLUMNS),
        lambda df: upsert_bars(df, warehouse),
    )


@job
def stream_refresh_monthly_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Stream raw bars into the cleaned table and return the refreshed monthly bars."""
    warehouse = Warehouse(spark, output_dir)
    stream = open_file_stream(
        warehouse, "monthly_bars", data_dir, MARKET_DATA, landing_dir
    )
    start_monthly_bars(stream, warehouse).awaitTermination()
    return warehouse.read(MONTHLY_BARS_TABLE)


def latest_quotes(raw_bars: DataFrame, quotes: DataFrame | None = None) -> DataFrame:
    """Return the latest quote per ticker after merging ``raw_bars`` into the existing ``quotes``.

    A quote stores the two latest bars and their load times. No other state is needed: older bars can't affect
    the result, and a correction to either bar is resolved against its stored load time.
    """
    bars = raw_bars.select(*_QUOTE_COLUMNS)
    if quotes is not None:
        previous_bars = quotes.select(
            "ticker", "previous_date", "previous_close", lit(None), "previous_loaded_at"
        )
        bars = quotes.select(*bars.columns).union(previous_bars).unionByName(bars)
    last_two_bars = top_per_group(
        get_latest_rows(bars, BAR_KEY), ["ticker"], [desc("trade_date")], 2, "recency"
    )

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("recency") == rank, col(column)))

    return last_two_bars.groupBy("ticker").agg(
        *[
            value_at_rank(1, column).alias(column)
            for column in ("trade_date", "close_price", "volume", "loaded_at")
        ],
        value_at_rank(2, "trade_date").alias("previous_date"),
        value_at_rank(2, "close_price").alias("previous_close"),
        growth(value_at_rank(1, "close_price"), value_at_rank(2, "close_price")).alias(
            "daily_return"
        ),
        value_at_rank(2, "loaded_at").alias("previous_loaded_at"),
    )


def start_latest_quotes(stream: FileStream, warehouse: Warehouse) -> StreamingQuery:
    """Start the query that maintains the latest quote per ticker."""

    def upsert_quotes(batch: DataFrame) -> None:
        table = warehouse.table(QUOTES_TABLE, "ticker")
        buckets, _ = table.partitions_of(batch)
        table.stage(
            latest_quotes(batch, table.read(buckets) if table.exists else None), buckets
        ).publish()

    return stream.start(
        stream.read(MARKET_DATA.ddl).select(*_QUOTE_COLUMNS), upsert_quotes
    )


@job
def stream_latest_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Stream uncleaned bars and return each ticker's latest close and its return since the previous bar."""
    warehouse = Warehouse(spark, output_dir)
    stream = open_file_stream(
        warehouse, "latest_quotes", data_dir, MARKET_DATA, landing_dir
    )
    start_latest_quotes(stream, warehouse).awaitTermination()
    return warehouse.read(QUOTES_TABLE).drop("previous_loaded_at")
