"""Build the silver price table: one standardised, valid bar per ticker and trading day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from marketloom.functions.coerce import is_finite
from marketloom.functions.text import standard_ticker
from marketloom.jobs import job
from marketloom.operators.keys import first_per_key, has_null
from marketloom.sources.inputs import read_input
from marketloom.sources.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    MARKET_DATA,
    PRICE_COLUMNS,
)
from marketloom.sources.warehouse import Warehouse, read_published

CLEAN_BARS_TABLE = "silver/market_data"
REJECTED_BARS_TABLE = "quarantine/rejected_bars"
CLEAN_COLUMNS = (*BAR_KEY, *BAR_VALUE_COLUMNS, "loaded_at")


def standardize_bars(raw: DataFrame) -> DataFrame:
    """Standardise ``ticker``, keeping the original value as ``source_ticker``."""
    # A non-nullable column stops downstream joins from inferring null filters that would standardise every row again.
    ticker = coalesce(standard_ticker("ticker"), lit(""))
    return raw.withColumns({"source_ticker": col("ticker"), "ticker": ticker})


def latest_bar_versions(
    standardized: DataFrame, precedence: Sequence[Column] = ()
) -> DataFrame:
    """Return the most recently loaded version of each bar, with a ``reject_reason`` if it is invalid.

    Deduplication ignores validity, so an invalid correction removes the bar instead of falling back to the
    previous version. ``precedence`` lists sort expressions that take priority over load time.
    """
    # Compute the reject reason first so that unused price columns can be pruned before the shuffle.
    validated = standardized.withColumn("reject_reason", _reject_reason())
    latest = first_per_key(
        validated, BAR_KEY, *precedence, desc("loaded_at"), "source_ticker"
    )
    return latest.select(*CLEAN_COLUMNS, "source_ticker", "reject_reason")


def _reject_reason() -> Column:
    below_low = least("open_price", "close_price") < col("low_price")
    above_high = greatest("open_price", "close_price") > col("high_price")
    return (
        when(col("ticker") == "", "BLANK_TICKER")
        .when(has_null(PRICE_COLUMNS), "NULL_PRICE")
        .when(
            (least(*PRICE_COLUMNS) <= 0) | ~is_finite(greatest(*PRICE_COLUMNS)),
            "BAD_PRICE",
        )
        .when(below_low | above_high, "OUT_OF_RANGE")
        .when(col("volume") < 0, "NEGATIVE_VOLUME")
    )


def clean_bars(raw: DataFrame) -> DataFrame:
    """Standardise and deduplicate raw bars, then drop the invalid ones.

    The result has at most one row per ticker and day regardless of how many versions were loaded, so the size
    of a per-ticker window partition is bounded by the number of days.
    """
    # Apply the null filter that a date join would infer, so all uses of the bars in one plan can reuse a shuffle.
    dated = raw.filter(isnotnull("trade_date"))
    return (
        latest_bar_versions(standardize_bars(dated))
        .filter(isnull("reject_reason"))
        .select(*CLEAN_COLUMNS)
    )


def read_clean_bars(
    spark: SparkSession, data_dir: str, bars_table: str | None = None
) -> DataFrame:
    """Read the cleaned or adjusted bars published at the ``bars_table`` path, or clean the market data if unset."""
    if bars_table:
        return read_published(spark, bars_table)
    return clean_bars(read_input(spark, data_dir, MARKET_DATA))


@job
def silver_market_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned price table and quarantine invalid bars with their reject reason."""
    warehouse = Warehouse(spark, output_dir)
    bars = latest_bar_versions(
        standardize_bars(read_input(spark, data_dir, MARKET_DATA))
    )
    accepted, rejected = warehouse.table(CLEAN_BARS_TABLE).stage_with_rejects(
        bars.drop("source_ticker"),
        "reject_reason",
        warehouse.table(REJECTED_BARS_TABLE),
    )
    rejected.publish()
    return accepted.publish()
