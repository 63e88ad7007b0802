"""Momentum backtest: equal-weighted portfolios ranked by past return and rebalanced monthly."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    lit,
    max_by,
    product,
    try_divide,
    zeroifnull,
)

from marketloom.functions.dates import month_number, month_start
from marketloom.jobs import job
from marketloom.operators.joins import join_by_day
from marketloom.operators.ranking import SCORE_DECIMALS
from marketloom.operators.sequences import with_prefix_sums
from marketloom.plans.layers.splits import read_adjusted_bars
from marketloom.sources.scratch import materialize_with_metrics


def compute_monthly_signals(bars: DataFrame) -> DataFrame:
    """Compute ``momentum`` per ticker and holding month, plus ``month_return`` if the ticker traded that month.

    For holding month t, momentum is the price growth from t-7 to t-2. It skips t-1 to avoid short-term
    reversal and uses no data from the holding month.
    """
    month_end_closes = bars.groupBy(
        "ticker", month_start("trade_date").alias("month")
    ).agg(max_by("close_price", "trade_date").alias("close"))
    closes, latest = materialize_with_metrics(
        month_end_closes, month=F.max(month_number("month"))
    )

    def close_at_offset(months: int) -> Column:
        ticker_window = Window.partitionBy("ticker").orderBy(month_number("month"))
        return F.max("close").over(ticker_window.rangeBetween(months, months))

    signals = closes.select(
        "ticker",
        add_months("month", 1).alias("month_start"),
        F.round(
            try_divide(close_at_offset(-1), close_at_offset(-6)), SCORE_DECIMALS
        ).alias("momentum"),
        (try_divide(close_at_offset(1), "close") - 1).alias("month_return"),
    )
    return signals.filter(
        isnotnull("momentum") & (month_number("month_start") <= lit(latest["month"]))
    )


def compute_portfolio_returns(signals: DataFrame, portfolios: int) -> DataFrame:
    """Compute monthly return, turnover and cumulative growth for portfolios numbered by ascending momentum."""
    ranked = with_prefix_sums(
        signals, ["month_start"], ["momentum", "ticker"], place=lit(1)
    )
    with_counts = join_by_day(
        ranked, signals.groupBy("month_start").count(), "month_start"
    )
    ticker_window = Window.partitionBy("ticker").orderBy(month_number("month_start"))
    in_same_portfolio = (
        F.max("portfolio")
        .over(ticker_window.rangeBetween(-1, -1))
        .eqNullSafe(col("portfolio"))
    )
    growth = product(1 + col("mean_return")).over(
        Window.partitionBy("portfolio").orderBy("month_start")
    )
    return (
        with_counts.withColumn(
            "portfolio",
            (1 + floor(portfolios * col("place") / col("count"))).cast("int"),
        )
        .withColumn("stayed", in_same_portfolio)
        .groupBy("month_start", "portfolio")
        .agg(
            count("*").alias("member_count"),
            count_if(~col("stayed")).alias("entered_count"),
            count_if(isnull("month_return")).alias("unpriced_count"),
            avg(zeroifnull("month_return")).alias("mean_return"),
        )
        .withColumn("growth", growth)
    )


@job
def momentum_backtest(
    spark: SparkSession,
    data_dir: str,
    portfolios: int = 5,
    bars_table: str | None = None,
) -> DataFrame:
    """Backtest monthly momentum portfolios on split-adjusted closes, without look-ahead, costs or cash dividends.

    A constituent with no close in its holding month remains in the portfolio with a return of 0.
    """
    return compute_portfolio_returns(
        compute_monthly_signals(
            read_adjusted_bars(spark, data_dir, bars_table=bars_table)
        ),
        portfolios,
    )
