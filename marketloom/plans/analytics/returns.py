"""Per-ticker time series metrics: returns, trends and drawdowns.

Prices are used as is. To account for splits, pass the output table of ``split_adjusted_prices`` as ``bars_table``.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, lag, stddev_samp, when

from marketloom.jobs import job
from marketloom.operators.timeseries import with_exponential_average
from marketloom.plans.layers.bars import read_clean_bars
from marketloom.sources.schemas import BAR_KEY

TRADING_DAYS_PER_YEAR = 252


def _ticker_window() -> WindowSpec:
    return Window.partitionBy("ticker").orderBy("trade_date")


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Return each cleaned bar's close and its ``daily_return`` since the previous bar, regardless of date gaps."""
    daily_return = col("close_price") / lag("close_price").over(_ticker_window()) - 1
    return bars.select(*BAR_KEY, "close_price", daily_return.alias("daily_return"))


def read_returns(
    spark: SparkSession, data_dir: str, bars_table: str | None = None
) -> DataFrame:
    """Read the cleaned bars and compute daily returns, excluding each ticker's first bar."""
    return compute_daily_returns(read_clean_bars(spark, data_dir, bars_table)).filter(
        isnotnull("daily_return")
    )


def with_trends(returns: DataFrame, span: int = 20) -> DataFrame:
    """Add simple and exponential moving averages of the close, and annualised volatility, over ``span`` bars."""
    rolling_window = _ticker_window().rowsBetween(1 - span, 0)
    row_number = F.row_number().over(_ticker_window())
    volatility = stddev_samp("daily_return").over(rolling_window) * math.sqrt(
        TRADING_DAYS_PER_YEAR
    )
    rolling_stats = returns.withColumns(
        {
            f"sma_{span}": when(
                row_number >= span, avg("close_price").over(rolling_window)
            ),
            f"volatility_{span}": when(row_number > span, volatility),
        }
    )
    return with_exponential_average(
        rolling_stats, f"ema_{span}", "close_price", ["ticker"], "trade_date", span
    )


@job
def daily_returns_and_trends(
    spark: SparkSession, data_dir: str, bars_table: str | None = None
) -> DataFrame:
    """Compute the daily return, 20-bar moving averages and 20-bar volatility for each cleaned bar."""
    return with_trends(
        compute_daily_returns(read_clean_bars(spark, data_dir, bars_table))
    )


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown from its running peak close. Ties resolve to the earliest trough."""
    close = col("close_price")
    trade_date = col("trade_date")
    ticker_partition = Window.partitionBy("ticker")

    def min_if(condition: Column, value: Column) -> Column:
        return F.min(when(condition, value))

    is_trough = (col("drawdown") == col("max_drawdown")) & (col("drawdown") > 0)
    # The running peak is non-decreasing, so the minimum peak among tied troughs belongs to the earliest one.
    trough_columns = {"trough_date": trade_date, "peak_close": col("peak")}
    drawdowns = (
        bars.withColumn(
            "peak",
            F.max(close).over(
                _ticker_window().rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn("drawdown", 1 - close / col("peak"))
        .withColumn("max_drawdown", F.max("drawdown").over(ticker_partition))
        .withColumns(
            {
                name: min_if(is_trough, value).over(ticker_partition)
                for name, value in trough_columns.items()
            }
        )
    )
    return drawdowns.groupBy("ticker").agg(
        count("*").alias("bar_count"),
        F.max("max_drawdown").alias("max_drawdown"),
        F.max("peak_close").alias("peak_close"),
        min_if(close == col("peak_close"), trade_date).alias("peak_date"),
        F.max("trough_date").alias("trough_date"),
        min_if(
            (trade_date > col("trough_date")) & (close >= col("peak_close")), trade_date
        ).alias("recovery_date"),
    )


@job
def max_drawdown(
    spark: SparkSession, data_dir: str, bars_table: str | None = None
) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery date, if any."""
    return compute_max_drawdowns(read_clean_bars(spark, data_dir, bars_table))
