"""Default data quality rules and report for the stored tables."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from marketloom.jobs import job
from marketloom.operators.rules import (
    ForeignKey,
    RowRule,
    Rule,
    Unique,
    accepted_values,
    check_rules,
    matches,
    not_null,
)
from marketloom.sources import schemas
from marketloom.sources.inputs import read_input
from marketloom.sources.warehouse import Warehouse


def default_rules() -> list[Rule]:
    """Return the default rules as a new list that the caller can modify."""
    bars = schemas.MARKET_DATA.name
    companies = schemas.COMPANY_OVERVIEW.name
    reports = schemas.INCOME_STATEMENTS.name
    indicators = schemas.ECONOMIC_INDICATORS.name
    return [
        not_null("close_not_null", bars, "close_price"),
        RowRule("close_positive", bars, expr("close_price > 0")),
        RowRule("high_not_below_low", bars, expr("high_price >= low_price")),
        matches("ticker_pattern", bars, "ticker", "[A-Z0-9.]+"),
        ForeignKey("bar_company_known", bars, "ticker", companies, "symbol"),
        Unique("symbol_unique", companies, ["symbol"]),
        matches("cik_pattern", companies, "cik", "[0-9]{10}"),
        not_null("fiscal_date_not_null", reports, "fiscal_date_ending"),
        accepted_values(
            "report_type_accepted",
            reports,
            "report_type",
            [schemas.ANNUAL, schemas.QUARTERLY],
        ),
        accepted_values(
            "currency_accepted", reports, "reported_currency", ["USD", "EUR", "JPY"]
        ),
        RowRule("revenue_not_negative", reports, expr("total_revenue >= 0")),
        ForeignKey("report_company_known", reports, "ticker", companies, "symbol"),
        not_null("value_not_null", indicators, "observation_value"),
    ]


@job
def quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Count the stored rows that fail each rule and write the report. Uses ``default_rules`` if ``rules`` is None.

    A rule may reference an input table or a published warehouse table such as ``silver/market_data``.
    """
    warehouse = Warehouse(spark, output_dir)
    input_tables = {table.name: table for table in schemas.ALL_TABLES}

    @cache
    def read_table(name: str) -> DataFrame:
        return (
            read_input(spark, data_dir, input_tables[name])
            if name in input_tables
            else warehouse.read(name)
        )

    report = check_rules(spark, read_table, default_rules() if rules is None else rules)
    return warehouse.write("audit/quality_report", report)
