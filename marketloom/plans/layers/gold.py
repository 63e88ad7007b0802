"""Build the gold tables: financial metrics per report, and a profile per company."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, max_by, struct, try_divide

from marketloom.functions.dates import month_number
from marketloom.functions.ratios import growth
from marketloom.jobs import job
from marketloom.operators.keys import first_per_key
from marketloom.plans.layers.bars import read_clean_bars
from marketloom.sources.inputs import read_current, read_input
from marketloom.sources.schemas import ANNUAL, COMPANY_OVERVIEW, INCOME_STATEMENTS
from marketloom.sources.warehouse import Warehouse

METRICS_TABLE = "gold/financial_metrics"
PROFILES_TABLE = "gold/company_profiles"

_MARGINS = {
    "gross_margin": "gross_profit",
    "operating_margin": "operating_income",
    "ebitda_margin": "ebitda",
    "net_margin": "net_income",
}
_GROWTH_METRICS = {"revenue_growth": "total_revenue", "net_income_growth": "net_income"}


def financial_metrics(reports: DataFrame) -> DataFrame:
    """Compute margins and year-on-year growth. ``reports`` must have one income report per key.

    Growth is measured against the latest report of the same type that ends in the same month of the prior year.
    """
    prior_year_window = (
        Window.partitionBy("ticker", "report_type")
        .orderBy(month_number("fiscal_date_ending"))
        .rangeBetween(-12, -12)
    )
    baseline = max_by(struct(*_GROWTH_METRICS.values()), "fiscal_date_ending").over(
        prior_year_window
    )
    return reports.withColumn("base", baseline).select(
        *INCOME_STATEMENTS.key,
        "reported_currency",
        "total_revenue",
        "net_income",
        *[
            try_divide(amount, "total_revenue").alias(name)
            for name, amount in _MARGINS.items()
        ],
        *[
            growth(col(amount), col(f"base.{amount}")).alias(name)
            for name, amount in _GROWTH_METRICS.items()
        ],
    )


def company_profiles(
    companies: DataFrame, bars: DataFrame, reports: DataFrame
) -> DataFrame:
    """Left-join each current company to its latest cleaned bar and latest annual report."""
    latest_bars = bars.groupBy(col("ticker").alias("symbol")).agg(
        F.max("trade_date").alias("last_trade_date"),
        max_by("close_price", "trade_date").alias("last_close"),
        max_by("volume", "trade_date").alias("last_volume"),
    )
    annual = reports.filter(
        (col("report_type") == ANNUAL) & isnotnull("fiscal_date_ending")
    )
    latest_annual = first_per_key(
        annual, ["ticker"], desc("fiscal_date_ending"), desc("loaded_at")
    ).select(
        col("ticker").alias("symbol"),
        "fiscal_date_ending",
        "total_revenue",
        "net_income",
    )
    return (
        companies.select(
            "symbol", "company_name", "sector", "industry", "market_capitalization"
        )
        .join(latest_bars, "symbol", "left")
        .join(latest_annual, "symbol", "left")
    )


def read_company_profiles(
    spark: SparkSession, data_dir: str, bars_table: str | None = None
) -> DataFrame:
    """Build company profiles from the stored overviews, income statements and bars."""
    companies = read_current(spark, data_dir, COMPANY_OVERVIEW)
    reports = read_input(spark, data_dir, INCOME_STATEMENTS)
    return company_profiles(
        companies, read_clean_bars(spark, data_dir, bars_table), reports
    )


@job
def gold_financial_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the metrics table: margins and year-on-year growth for every annual and quarterly report."""
    metrics = financial_metrics(read_current(spark, data_dir, INCOME_STATEMENTS))
    return Warehouse(spark, output_dir).write(METRICS_TABLE, metrics)


@job
def gold_company_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bars_table: str | None = None,
) -> DataFrame:
    """Write the profile table: every company with its latest cleaned bar and its latest annual report."""
    return Warehouse(spark, output_dir).write(
        PROFILES_TABLE, read_company_profiles(spark, data_dir, bars_table)
    )
