"""Trailing financials, valuations and peer rankings from income statements. No currency conversion is applied."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    desc,
    isnotnull,
    try_divide,
    try_parse_json,
    when,
)

from marketloom.functions.dates import month_number, quarter_cycle
from marketloom.functions.payloads import get_number_field
from marketloom.functions.ratios import ratio_to_positive
from marketloom.jobs import job
from marketloom.operators.joins import join_as_of
from marketloom.operators.keys import first_per_key, has_null
from marketloom.operators.sequences import with_order_statistics
from marketloom.plans.analytics.market import read_classification
from marketloom.plans.layers.bars import read_clean_bars
from marketloom.plans.layers.gold import financial_metrics
from marketloom.sources.inputs import read_current, read_input
from marketloom.sources.schemas import (
    ANNUAL,
    BAR_KEY,
    COMPANY_OVERVIEW,
    INCOME_STATEMENTS,
    QUARTERLY,
)


def get_latest_report_per(
    period: Column, reports: DataFrame, report_type: str
) -> DataFrame:
    """Return the latest report of the given type per ticker and period, by fiscal end date and then load time."""
    candidates = reports.filter(
        (col("report_type") == report_type) & ~has_null(INCOME_STATEMENTS.key)
    )
    return first_per_key(
        candidates, ["ticker", period], desc("fiscal_date_ending"), desc("loaded_at")
    )


def compute_ttm_totals(reports: DataFrame) -> DataFrame:
    """Compute trailing-twelve-month (TTM) totals at each quarter end.

    A total is null unless all four quarters report the amount in the same currency.
    """
    month = month_number("fiscal_date_ending")
    quarters = get_latest_report_per(month, reports, QUARTERLY).withColumns(
        {"month": month, "cycle": quarter_cycle("fiscal_date_ending")}
    )
    ttm_window = (
        Window.partitionBy("ticker", "reported_currency", "cycle")
        .orderBy("month")
        .rangeBetween(-9, 0)
    )

    def ttm_sum(column: str) -> Column:
        return when(count(column).over(ttm_window) == 4, F.sum(column).over(ttm_window))

    return quarters.select(
        "ticker",
        "fiscal_date_ending",
        "reported_currency",
        count("*").over(ttm_window).cast("int").alias("quarter_count"),
        ttm_sum("total_revenue").alias("ttm_revenue"),
        ttm_sum("net_income").alias("ttm_net_income"),
    ).withColumn("ttm_net_margin", try_divide("ttm_net_income", "ttm_revenue"))


@job
def trailing_year_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quarterly reports into trailing-twelve-month revenue, net income and net margin."""
    return compute_ttm_totals(read_input(spark, data_dir, INCOME_STATEMENTS))


@job
def valuation_as_of(
    spark: SparkSession,
    data_dir: str,
    lag_days: int = 45,
    bars_table: str | None = None,
) -> DataFrame:
    """Compute market cap and valuation ratios per company and trading day, using an as-of join to TTM results.

    A quarter is treated as available ``lag_days`` after it ends, to avoid look-ahead bias.
    """
    ttm_income = trailing_year_income(spark, data_dir).select(
        *("ticker", "fiscal_date_ending", "ttm_revenue", "ttm_net_income"),
        date_add("fiscal_date_ending", lag_days).alias("due_date"),
    )
    shares = read_current(spark, data_dir, COMPANY_OVERVIEW).select(
        col("symbol").alias("ticker"),
        get_number_field(try_parse_json("raw_payload"), "SharesOutstanding").alias(
            "shares"
        ),
    )
    bars = read_clean_bars(spark, data_dir, bars_table).select(*BAR_KEY, "close_price")
    market_cap = when(col("shares") > 0, col("close_price") * col("shares"))
    return (
        join_as_of(bars, ttm_income, ["ticker"], "trade_date", "due_date")
        .join(shares, "ticker", "left")
        .select(
            *BAR_KEY,
            "fiscal_date_ending",
            market_cap.alias("market_value"),
            ratio_to_positive(market_cap, col("ttm_revenue")).alias("price_to_sales"),
            ratio_to_positive(market_cap, col("ttm_net_income")).alias(
                "price_to_earnings"
            ),
        )
    )


@job
def sector_peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each company's annual net margin within its sector and fiscal year. Ties share a rank."""
    year = F.year("fiscal_date_ending")
    metrics = financial_metrics(
        get_latest_report_per(
            year, read_input(spark, data_dir, INCOME_STATEMENTS), ANNUAL
        )
    )
    margins = metrics.select("ticker", year.alias("fiscal_year"), "net_margin").filter(
        isnotnull("net_margin")
    )
    peers = margins.join(read_classification(spark, data_dir, "sector"), "ticker")
    return with_order_statistics(
        peers, ["sector", "fiscal_year"], "net_margin", "ticker"
    ).select(
        *("ticker", "fiscal_year", "sector", "net_margin"),
        col("group_size").alias("peer_count"),
        (col("greater") + 1).alias("margin_rank"),
        (col("smaller") / col("group_size")).alias("share_below"),
        col("median").alias("sector_median"),
    )
