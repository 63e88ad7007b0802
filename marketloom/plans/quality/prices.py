"""Time series quality checks for prices: freshness, gaps and outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    expr,
    size,
    sort_array,
    when,
)

from marketloom.jobs import job
from marketloom.operators.joins import join_by_day
from marketloom.operators.timeseries import build_trading_calendar
from marketloom.plans.ingestion.feeds import PRICES
from marketloom.plans.layers.bars import read_clean_bars
from marketloom.sources.inputs import read_input
from marketloom.sources.schemas import BAR_KEY, REQUEST_MANIFEST, STOCK_PRICES


@job
def price_freshness(spark: SparkSession, data_dir: str, max_lag: int = 5) -> DataFrame:
    """Classify each ticker in the manifest as MISSING, STALE or FRESH by the trading days since its last bar.

    Trading days are the dates on which any ticker has a stored bar, so the result doesn't depend on today's date.
    """
    manifest = read_input(spark, data_dir, REQUEST_MANIFEST)
    expected_tickers = (
        manifest.filter(col("feed") == PRICES.name)
        .select(col("entity").alias("ticker"))
        .distinct()
    )
    bars = read_input(spark, data_dir, STOCK_PRICES)
    last_bars = bars.groupBy("ticker").agg(
        F.max("trade_date").alias("trade_date"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    lags = join_by_day(
        last_bars, build_trading_calendar(bars, "trade_date"), "trade_date"
    )
    lag = col("days_left")
    return expected_tickers.join(lags, "ticker", "left").select(
        "ticker",
        col("trade_date").alias("last_trade_date"),
        "last_loaded_at",
        lag.alias("days_behind"),
        when(lag.isNull(), "MISSING")
        .when(lag > max_lag, "STALE")
        .otherwise("FRESH")
        .alias("freshness"),
    )


def find_gaps(bars: DataFrame) -> DataFrame:
    """Return the ranges of missing trading days between each ticker's consecutive cleaned bars."""
    calendar_bars = join_by_day(
        bars.select(*BAR_KEY), build_trading_calendar(bars, "trade_date"), "trade_date"
    )
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    return calendar_bars.select(
        "ticker",
        F.lag("next_day").over(ticker_window).alias("gap_start"),
        col("previous_day").alias("gap_end"),
        (col("day_no") - F.lag("day_no").over(ticker_window) - 1).alias("missing_days"),
    ).filter("missing_days > 0")


@job
def price_gaps(
    spark: SparkSession, data_dir: str, bars_table: str | None = None
) -> DataFrame:
    """List the gaps in each ticker's cleaned history as date ranges to backfill.

    A day counts as missing only if another ticker has a bar on it, which excludes weekends and holidays.
    """
    return find_gaps(read_clean_bars(spark, data_dir, bars_table))


def find_outliers(
    bars: DataFrame, window_radius: int = 5, min_bars: int = 5, factor: float = 2.0
) -> DataFrame:
    """Return the cleaned bars whose close is above ``median * factor`` or below ``median / factor``.

    The rolling median covers the bar itself and up to ``window_radius`` bars on each side.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    close = col("close_price")
    window_closes = col("nearby")
    window_size = col("window_bars")
    closes = array(
        *[
            F.lag(close, offset).over(ticker_window)
            for offset in range(-window_radius, window_radius + 1)
        ]
    )
    # The median lies between the window's min and max, so prefilter on those to avoid sorting every window.
    candidates = bars.withColumn("nearby", closes).filter(
        (close > array_min(window_closes) * factor)
        | (close < array_max(window_closes) / factor)
    )
    median = col("median_close")
    return (
        candidates.withColumn("nearby", sort_array(array_compact(window_closes)))
        .withColumn("window_bars", size(window_closes))
        .withColumn(
            "median_close",
            expr("(nearby[(window_bars - 1) DIV 2] + nearby[window_bars DIV 2]) / 2"),
        )
        .filter(
            (window_size >= min_bars)
            & ((close > median * factor) | (close < median / factor))
        )
        .select(*BAR_KEY, close, median, (close / median).alias("ratio"), window_size)
    )


@job
def price_outliers(
    spark: SparkSession, data_dir: str, bars_table: str | None = None
) -> DataFrame:
    """Flag likely bad ticks: closes more than twice, or less than half, the rolling median."""
    return find_outliers(read_clean_bars(spark, data_dir, bars_table))
