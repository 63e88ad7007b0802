"""Reconciliation checks between data sources."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    expr,
    isnotnull,
    isnull,
    last_day,
    when,
)

from marketloom.functions.dates import month_number, quarter_cycle, utc_date
from marketloom.functions.ratios import growth
from marketloom.jobs import job
from marketloom.operators.keys import first_per_key, has_null
from marketloom.plans.layers.bars import clean_bars, read_clean_bars
from marketloom.sources.inputs import read_current, read_input
from marketloom.sources.schemas import (
    ANNUAL,
    BAR_KEY,
    COMPANY_OVERVIEW,
    INCOME_STATEMENTS,
    MARKET_DATA,
    QUARTERLY,
    STOCK_PRICES,
    TableSpec,
)


@job
def annual_quarter_reconciliation(
    spark: SparkSession, data_dir: str, tolerance: float = 0.005
) -> DataFrame:
    """Compare each annual revenue with the sum of its four quarters: MATCH, MISMATCH or INCOMPLETE.

    ``tolerance`` is the maximum allowed difference, as a fraction of annual revenue.
    """
    statements = read_input(spark, data_dir, INCOME_STATEMENTS).filter(
        ~has_null(INCOME_STATEMENTS.key)
    )
    is_annual = col("report_type") == ANNUAL
    period_end = col("fiscal_date_ending")
    # Check every annual report, but deduplicate quarters that end in the same month, keeping the latest.
    period_key = when(is_annual, period_end).otherwise(last_day(period_end))
    reports = first_per_key(
        statements,
        ["ticker", "report_type", period_key],
        period_end.desc(),
        desc("loaded_at"),
    )

    year_window = (
        Window.partitionBy("ticker", "cycle").orderBy("month").rangeBetween(-9, 0)
    )
    quarter_revenue = when(col("report_type") == QUARTERLY, col("total_revenue"))
    annual_totals = (
        reports.withColumns(
            {"cycle": quarter_cycle(period_end), "month": month_number(period_end)}
        )
        .withColumns(
            {
                "found": count(quarter_revenue).over(year_window),
                "total": F.sum(quarter_revenue).over(year_window),
            }
        )
        .filter(is_annual)
        .select(
            "ticker",
            period_end,
            col("total_revenue").alias("annual_revenue"),
            col("found").cast("int").alias("quarters_found"),
            when(col("found") == 4, col("total")).alias("quarter_revenue"),
        )
        .withColumn("difference", col("annual_revenue") - col("quarter_revenue"))
    )
    within_tolerance = F.abs("difference") <= tolerance * F.abs("annual_revenue")
    return annual_totals.withColumn(
        "status",
        when(isnull("difference"), "INCOMPLETE")
        .when(within_tolerance, "MATCH")
        .otherwise("MISMATCH"),
    )


@job
def year_range_reconciliation(
    spark: SparkSession, data_dir: str, bars_table: str | None = None
) -> DataFrame:
    """Check that each overview's reported high-low range contains the cleaned bars of its trailing 52 weeks."""
    reported = read_current(spark, data_dir, COMPANY_OVERVIEW).select(
        "symbol",
        utc_date("loaded_at").alias("as_of_date"),
        col("fifty_two_week_high").alias("reported_high"),
        col("fifty_two_week_low").alias("reported_low"),
    )
    bars = read_clean_bars(spark, data_dir, bars_table)
    in_trailing_year = datediff("as_of_date", "trade_date").between(0, 52 * 7 - 1)
    ranges = (
        reported.join(bars, (col("symbol") == col("ticker")) & in_trailing_year, "left")
        .groupBy(*reported.columns)
        .agg(
            F.max("high_price").alias("observed_high"),
            F.min("low_price").alias("observed_low"),
            count("trade_date").alias("bar_count"),
        )
    )
    missing_data = (col("bar_count") == 0) | has_null(["reported_high", "reported_low"])
    out_of_range = expr("observed_high > reported_high OR observed_low < reported_low")
    return ranges.withColumn(
        "status",
        when(missing_data, "UNCHECKED")
        .when(out_of_range, "OUTSIDE")
        .otherwise("WITHIN"),
    )


@job
def price_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatches between cleaned bars from the market-data service and from the delivered files.

    The status is DIFFERENT if the close or volume differs. A bar missing from the files is ONLY_SERVICE for a gap
    in their history of the ticker, BEFORE_FILES or AFTER_FILES for a date outside that history (e.g. deliveries have
    stopped), or NEVER_IN_FILES if the ticker is absent. Bars missing from the service get the equivalent statuses.
    """

    def read_source_bars(table: TableSpec, prefix: str) -> DataFrame:
        bars = clean_bars(read_input(spark, data_dir, table)).select(
            *BAR_KEY, "close_price", "volume"
        )
        return bars.toDF(*BAR_KEY, f"{prefix}_close", f"{prefix}_volume")

    def classify_missing_bar(prefix: str, source_label: str, gap_status: str) -> Column:
        trade_date = col("trade_date")
        ticker_window = Window.partitionBy("ticker")
        source_date = when(isnotnull(f"{prefix}_close"), trade_date)
        return (
            when(
                F.min(source_date).over(ticker_window).isNull(),
                f"NEVER_IN_{source_label}",
            )
            .when(
                trade_date < F.min(source_date).over(ticker_window),
                f"BEFORE_{source_label}",
            )
            .when(
                trade_date > F.max(source_date).over(ticker_window),
                f"AFTER_{source_label}",
            )
            .otherwise(gap_status)
        )

    status = (
        when(
            isnull("file_close"), classify_missing_bar("file", "FILES", "ONLY_SERVICE")
        )
        .when(
            isnull("service_close"),
            classify_missing_bar("service", "SERVICE", "ONLY_FILES"),
        )
        .when(
            expr("service_close <> file_close OR service_volume <> file_volume"),
            "DIFFERENT",
        )
    )
    return (
        read_source_bars(STOCK_PRICES, "service")
        .join(read_source_bars(MARKET_DATA, "file"), list(BAR_KEY), "full")
        .withColumn("status", status)
        .filter(isnotnull("status"))
        .select(
            *BAR_KEY,
            "status",
            "service_close",
            "file_close",
            "service_volume",
            "file_volume",
        )
        .withColumn("close_difference", growth(col("file_close"), col("service_close")))
    )
