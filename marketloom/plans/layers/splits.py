"""Adjust cleaned bars for stock splits, so downstream jobs don't mistake a split for a price drop."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc,
    isnull,
    lead,
    lit,
    product,
    try_divide,
)

from marketloom.functions.coerce import is_finite
from marketloom.functions.text import standard_ticker
from marketloom.jobs import job
from marketloom.operators.keys import first_per_key
from marketloom.plans.layers.bars import read_clean_bars
from marketloom.sources.inputs import read_input
from marketloom.sources.schemas import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    CORPORATE_ACTIONS,
    PRICE_COLUMNS,
)
from marketloom.sources.warehouse import Warehouse

ADJUSTED_BARS_TABLE = "silver/adjusted_prices"
DEFAULT_AS_OF = date(2024, 12, 31)


def get_effective_splits(actions: DataFrame, as_of: date) -> DataFrame:
    """Return the latest announcement per standardised ticker and effective date up to ``as_of``, if its ratio is valid."""
    effective = actions.withColumn("ticker", standard_ticker("ticker")).filter(
        col("effective_date") <= as_of
    )
    key = ["ticker", "effective_date"]
    ratio = col("split_ratio")
    latest = first_per_key(
        effective.dropna(subset=key), key, desc("announced_at"), desc("action_id")
    )
    return latest.filter((ratio > 0) & is_finite(ratio)).select(*key, ratio)


def adjust_for_splits(
    bars: DataFrame, actions: DataFrame, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Adjust cleaned bars for splits effective up to ``as_of``, adding ``split_factor`` and ``daily_return``.

    Splits and bars are unioned and scanned once per ticker in descending date order, which avoids join fan-out.
    A split sorts after the bar on its effective date, because that bar is already post-split.
    """
    splits = get_effective_splits(actions, as_of).withColumnRenamed(
        "effective_date", "trade_date"
    )
    timeline = bars.select(*BAR_KEY, *BAR_VALUE_COLUMNS).unionByName(
        splits, allowMissingColumns=True
    )
    desc_window = Window.partitionBy("ticker").orderBy(
        desc("trade_date"), asc_nulls_first("split_ratio")
    )
    factor = col("split_factor")
    return (
        timeline.withColumn(
            "split_factor", coalesce(product("split_ratio").over(desc_window), lit(1.0))
        )
        .filter(isnull("split_ratio"))
        .withColumns(
            {
                **{price: try_divide(price, factor) for price in PRICE_COLUMNS},
                "volume": col("volume") * factor,
            }
        )
        .withColumn(
            "daily_return",
            try_divide("close_price", lead("close_price").over(desc_window)) - 1,
        )
        .drop("split_ratio")
    )


def read_adjusted_bars(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    bars_table: str | None = None,
) -> DataFrame:
    """Read cleaned bars from ``bars_table`` or the market data, and adjust for splits unless already adjusted."""
    bars = read_clean_bars(spark, data_dir, bars_table)
    if "split_factor" in bars.columns:
        return bars
    return adjust_for_splits(
        bars, read_input(spark, data_dir, CORPORATE_ACTIONS), as_of
    )


@job
def split_adjusted_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    bars_table: str | None = None,
) -> DataFrame:
    """Write the cleaned bars adjusted for announced splits effective on or before ``as_of``.

    Splits come only from corporate actions and are never inferred from prices. The cleaned table stays unadjusted.
    """
    adjusted = read_adjusted_bars(spark, data_dir, as_of, bars_table)
    return Warehouse(spark, output_dir).write(ADJUSTED_BARS_TABLE, adjusted)
