"""Low-cost approximate profiling of the largest raw table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    kll_merge_agg_bigint,
    kll_merge_agg_double,
    kll_sketch_agg_bigint,
    kll_sketch_agg_double,
    kll_sketch_get_n_bigint,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_bigint,
    kll_sketch_get_quantile_double,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from marketloom.functions.coerce import is_finite
from marketloom.functions.dates import month_start
from marketloom.jobs import job
from marketloom.sources.inputs import read_input
from marketloom.sources.schemas import BAR_KEY, MARKET_DATA

# HLL with 2**14 registers has a 0.8% standard error; KLL with k=2,048 has a rank error of about 0.15%.
_HLL_PRECISION = 14
_QUANTILE_SKETCH_SIZE = 2048


def _build_monthly_sketches(bars: DataFrame) -> DataFrame:
    close = when(is_finite(col("close_price")), col("close_price"))
    return bars.groupBy(month_start("trade_date").alias("month")).agg(
        count("*").alias("rows"),
        count_if(isnull("close_price")).alias("null_closes"),
        hll_sketch_agg(xxhash64("ticker"), _HLL_PRECISION).alias("tickers"),
        hll_sketch_agg(xxhash64(*BAR_KEY), _HLL_PRECISION).alias("bars"),
        kll_sketch_agg_double(close, _QUANTILE_SKETCH_SIZE).alias("closes"),
        kll_sketch_agg_bigint("volume", _QUANTILE_SKETCH_SIZE).alias("volumes"),
    )


def _merged_estimates() -> list[Column]:
    close_sketch = kll_merge_agg_double("closes", _QUANTILE_SKETCH_SIZE)
    volume_sketch = kll_merge_agg_bigint("volumes", _QUANTILE_SKETCH_SIZE)

    def close_quantile(q: float) -> Column:
        return when(
            kll_sketch_get_n_double(close_sketch) > 0,
            kll_sketch_get_quantile_double(close_sketch, lit(q)),
        )

    def volume_quantile(q: float) -> Column:
        return when(
            kll_sketch_get_n_bigint(volume_sketch) > 0,
            kll_sketch_get_quantile_bigint(volume_sketch, lit(q)),
        )

    return [
        zeroifnull(F.sum("rows")).alias("row_count"),
        zeroifnull(F.sum("null_closes")).alias("null_close_count"),
        hll_sketch_estimate(hll_union_agg("tickers")).alias("distinct_tickers"),
        hll_sketch_estimate(hll_union_agg("bars")).alias("distinct_bars"),
        close_quantile(0.01).alias("close_p01"),
        close_quantile(0.5).alias("close_p50"),
        close_quantile(0.99).alias("close_p99"),
        volume_quantile(0.5).alias("volume_p50"),
        volume_quantile(0.99).alias("volume_p99"),
    ]


@job
def approx_market_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw bars per month and overall, with exact row counts and approximate distinct counts and quantiles.

    The table is scanned once into bounded-size sketches, and the overall (ALL) row merges the monthly sketches.
    """
    monthly_sketches = _build_monthly_sketches(read_input(spark, data_dir, MARKET_DATA))
    estimates = _merged_estimates()
    monthly_profile = monthly_sketches.groupBy(
        date_format("month", "yyyy-MM").alias("period")
    ).agg(*estimates)
    return monthly_profile.unionByName(
        monthly_sketches.select(lit("ALL").alias("period"), *estimates)
    )
