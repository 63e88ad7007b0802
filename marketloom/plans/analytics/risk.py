"""Per-company market risk measures, computed from the published silver and gold tables."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    row_number,
    stddev_samp,
    when,
    zeroifnull,
)

from marketloom.jobs import job
from marketloom.plans.analytics.market import regress_on_market
from marketloom.plans.analytics.returns import (
    TRADING_DAYS_PER_YEAR,
    compute_max_drawdowns,
)
from marketloom.plans.layers.build import CLEAN_PRICES_TABLE, build_layers
from marketloom.plans.layers.gold import PROFILES_TABLE
from marketloom.plans.layers.splits import adjust_for_splits
from marketloom.sources.inputs import read_input
from marketloom.sources.schemas import BAR_KEY, CORPORATE_ACTIONS
from marketloom.sources.scratch import materialize
from marketloom.sources.warehouse import Warehouse

RISK_TABLE = "gold/company_risk"
MIN_RETURNS = 30
# The tail is the worst 1 in 20 returns (count rounded up), which gives a 95% confidence level.
_RETURNS_PER_TAIL_OBSERVATION = 20


def compute_risk_measures(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute five risk measures per company from adjusted bars; null with fewer than ``MIN_RETURNS`` returns."""
    daily_return = col("daily_return")
    window = Window.partitionBy("ticker")
    returns = bars.filter(daily_return.isNotNull())
    tail_size = ceil(count("*").over(window) / _RETURNS_PER_TAIL_OBSERVATION)
    return_stats = (
        returns.withColumn(
            "tail",
            when(
                row_number().over(window.orderBy(daily_return)) <= tail_size,
                daily_return,
            ),
        )
        .groupBy("ticker")
        .agg(
            count("*").alias("return_count"),
            (stddev_samp(daily_return) * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
                "volatility"
            ),
            (0 - F.max("tail")).alias("value_at_risk"),
            (0 - avg("tail")).alias("expected_shortfall"),
        )
    )
    betas = regress_on_market(returns, MIN_RETURNS).select("ticker", "beta")
    risk_measures = return_stats.join(compute_max_drawdowns(bars), "ticker").join(
        betas, "ticker", "left"
    )
    measure_columns = (
        "volatility",
        "value_at_risk",
        "expected_shortfall",
        "max_drawdown",
        "beta",
    )
    return companies.join(risk_measures, col("symbol") == col("ticker"), "left").select(
        "symbol",
        "sector",
        zeroifnull("return_count").alias("return_count"),
        *[
            when(col("return_count") >= MIN_RETURNS, col(name)).alias(name)
            for name in measure_columns
        ],
    )


@job
def company_risk_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    build: bool = True,
) -> DataFrame:
    """Write each company's volatility, value at risk, expected shortfall, drawdown and beta, adjusted for splits.

    Bars and companies come from the published silver and gold tables, which are built first if ``build`` is true.
    """
    warehouse = Warehouse(spark, output_dir)
    if build:
        build_layers(warehouse, data_dir)
    adjusted = adjust_for_splits(
        warehouse.read(CLEAN_PRICES_TABLE),
        read_input(spark, data_dir, CORPORATE_ACTIONS),
    )
    bars = materialize(adjusted.select(*BAR_KEY, "close_price", "daily_return"))
    return warehouse.write(
        RISK_TABLE, compute_risk_measures(bars, warehouse.read(PROFILES_TABLE))
    )
