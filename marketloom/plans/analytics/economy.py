"""Economic indicator growth and macroeconomic enrichment of daily prices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, last, lit, max_by, month, when, year

from marketloom.functions.ratios import growth, ratio_to_positive
from marketloom.jobs import job
from marketloom.operators.joins import join_as_of, join_by_day
from marketloom.plans.layers.bars import clean_bars
from marketloom.sources.inputs import read_current, read_input
from marketloom.sources.schemas import BAR_KEY, ECONOMIC_INDICATORS, MARKET_DATA

# Macroeconomic series joined to prices. Each becomes a column named after the series in lower case.
_CPI = "CPI"
_MACRO_SERIES = (_CPI, "UNEMPLOYMENT_RATE", "REAL_GDP")


@job
def indicator_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's change from the previous non-null value and its same-date year-over-year growth."""
    day = col("observation_date")
    value = col("observation_value")
    # With dates encoded as yyyyMMdd integers, subtracting 10,000 gives the same month and day a year earlier.
    series_window = Window.partitionBy("indicator_name").orderBy("day_number")
    prior_rows = series_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        read_current(spark, data_dir, ECONOMIC_INDICATORS)
        .withColumn("day_number", year(day) * 10_000 + month(day) * 100 + F.day(day))
        .select(
            "indicator_name",
            day,
            value,
            F.max(when(value.isNotNull(), day)).over(prior_rows).alias("previous_date"),
            (value - last(value, ignorenulls=True).over(prior_rows)).alias(
                "period_change"
            ),
            growth(
                value, F.max(value).over(series_window.rangeBetween(-10_000, -10_000))
            ).alias("year_growth"),
        )
    )


def build_macro_calendar(trade_dates: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each macro series' last non-null value as of each ``trade_date``, plus the overall ``latest_cpi``."""
    name = col("indicator_name")
    value = col("observation_value")
    valid_observations = observations.filter(
        name.isin(*_MACRO_SERIES) & value.isNotNull()
    ).select(
        name,
        "observation_date",
        value,
        max_by(value, "observation_date")
        .over(Window.partitionBy(name))
        .alias("latest_value"),
    )
    date_spine = trade_dates.select(
        "trade_date", explode(lit(list(_MACRO_SERIES))).alias("indicator_name")
    )
    return (
        join_as_of(
            date_spine,
            valid_observations,
            ["indicator_name"],
            "trade_date",
            "observation_date",
        )
        .groupBy("trade_date")
        .agg(
            *[
                F.max(when(name == series, value)).alias(series.lower())
                for series in _MACRO_SERIES
            ],
            F.max(when(name == _CPI, col("latest_value"))).alias("latest_cpi"),
        )
    )


@job
def prices_with_macro_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich cleaned closing prices with as-of CPI, unemployment and real GDP, and the inflation-adjusted close.

    The as-of join runs once per date rather than once per bar, producing a lookup table that grows
    only with the number of dates.
    """
    raw = read_input(spark, data_dir, MARKET_DATA)
    calendar = build_macro_calendar(
        raw.select("trade_date").distinct(),
        read_current(spark, data_dir, ECONOMIC_INDICATORS),
    )
    real_close = ratio_to_positive(col("close_price") * col("latest_cpi"), col("cpi"))
    return join_by_day(clean_bars(raw), calendar, "trade_date").select(
        *BAR_KEY,
        "close_price",
        *map(str.lower, _MACRO_SERIES),
        real_close.alias("real_close"),
    )
