"""Sector indices, market betas and industry peer correlations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    product,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from marketloom.functions.coerce import null_if_missing_label
from marketloom.jobs import job
from marketloom.operators.correlation import find_most_correlated
from marketloom.operators.joins import join_by_day
from marketloom.plans.analytics.returns import read_returns
from marketloom.sources.inputs import read_current
from marketloom.sources.schemas import COMPANY_OVERVIEW


def read_classification(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    """Read each ticker's current ``sector`` or ``industry``, as selected by ``level``, dropping missing values."""
    companies = read_current(spark, data_dir, COMPANY_OVERVIEW)
    return companies.select(
        col("symbol").alias("ticker"), null_if_missing_label(col(level)).alias(level)
    ).dropna()


def compute_sector_index(returns: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compute daily breadth and mean return per sector, and compound the returns into a base-100 index."""
    daily_return = col("daily_return")
    daily_stats = (
        returns.filter(daily_return.isNotNull())
        .join(sectors, "ticker")
        .groupBy("sector", "trade_date")
        .agg(
            count("*").alias("member_count"),
            count_if(daily_return > 0).alias("advancers"),
            count_if(daily_return < 0).alias("decliners"),
            avg(daily_return).alias("mean_return"),
        )
    )
    compounded = product(1 + col("mean_return")).over(
        Window.partitionBy("sector").orderBy("trade_date")
    )
    return daily_stats.withColumn("index_level", 100 * compounded)


@job
def sector_index(
    spark: SparkSession, data_dir: str, bars_table: str | None = None
) -> DataFrame:
    """Build a daily equal-weighted price index for every known sector."""
    return compute_sector_index(
        read_returns(spark, data_dir, bars_table),
        read_classification(spark, data_dir, "sector"),
    )


def regress_on_market(returns: DataFrame, min_returns: int = 30) -> DataFrame:
    """Fit a least-squares regression of each ticker's daily returns on the equal-weighted market return."""
    stock_return = col("daily_return")
    market_return = col("market_return")
    market_by_day = returns.groupBy("trade_date").agg(
        avg(stock_return).alias("market_return")
    )
    # Compare min and max to detect a constant series exactly; its variance may be non-zero due to rounding error.
    market_varies = F.min(market_return) < F.max(market_return)
    stock_varies = F.min(stock_return) < F.max(stock_return)
    covariance = covar_pop(stock_return, market_return)
    beta = when(market_varies, try_divide(covariance, var_pop(market_return)))
    correlation = try_divide(
        covariance, sqrt(var_pop(market_return) * var_pop(stock_return))
    )
    return (
        join_by_day(returns, market_by_day, "trade_date")
        .groupBy("ticker")
        .agg(
            count("*").alias("return_count"),
            beta.alias("beta"),
            (avg(stock_return) - beta * avg(market_return)).alias("alpha"),
            when(market_varies & stock_varies, correlation).alias("correlation"),
        )
        .filter(col("return_count") >= min_returns)
    )


@job
def market_beta(
    spark: SparkSession, data_dir: str, bars_table: str | None = None
) -> DataFrame:
    """Estimate each ticker's beta from its cleaned prices and include the provider's reported beta for comparison."""
    companies = read_current(spark, data_dir, COMPANY_OVERVIEW)
    reported_betas = companies.select(
        col("symbol").alias("ticker"), col("beta").alias("reported_beta")
    )
    return regress_on_market(read_returns(spark, data_dir, bars_table)).join(
        reported_betas, "ticker", "left"
    )


@job
def correlated_peers(
    spark: SparkSession,
    data_dir: str,
    peers: int = 5,
    min_days: int = 60,
    bars_table: str | None = None,
) -> DataFrame:
    """Find each company's top industry peers by correlation of daily returns."""
    returns = read_returns(spark, data_dir, bars_table).select(
        "ticker", "trade_date", "daily_return"
    )
    industries = read_classification(spark, data_dir, "industry")
    top_k = find_most_correlated(
        returns.toDF("name", "day", "value"),
        industries.toDF("name", "group"),
        peers,
        min_days,
    )
    renamed = top_k.withColumnsRenamed(
        {"name": "ticker", "peer": "peer_ticker", "group": "industry"}
    )
    return renamed.select(
        "ticker", "peer_ticker", "industry", "peer_rank", "common_days", "correlation"
    )
