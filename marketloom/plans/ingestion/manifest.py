"""Plan the market data API requests for the next run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, struct

from marketloom.functions.text import standard_ticker
from marketloom.jobs import job
from marketloom.operators.merge import union_all
from marketloom.plans.ingestion.feeds import INCOME, INDICATORS, OVERVIEW, PRICES
from marketloom.sources.inputs import read_input
from marketloom.sources.schemas import REQUEST_MANIFEST

_COMPANY_FEEDS = (PRICES, OVERVIEW, INCOME)


def build_request_manifest(tickers_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Build a manifest with three requests per ticker and one per economic series.

    ``tickers_df`` has the column ``entity``; ``series_df`` has ``entity``, ``endpoint`` and ``series_interval``.
    """
    endpoints = create_map(
        *[lit(name) for feed in _COMPANY_FEEDS for name in (feed.name, feed.endpoint)]
    )
    company_requests_df = tickers_df.select(
        "entity", explode(endpoints).alias("feed", "endpoint")
    )
    series_requests_df = series_df.withColumn("feed", lit(INDICATORS.name))
    return company_requests_df.unionByName(
        series_requests_df, allowMissingColumns=True
    ).select(*REQUEST_MANIFEST.columns)


@job
def plan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the existing manifest with the requests required to refresh every stored company and series.

    A company in any of the three company tables requires all three requests. ``is_listed`` is false for
    requests missing from the manifest, whose data would silently go stale.
    """
    raw_tickers_df = union_all(
        read_input(spark, data_dir, feed.table).select(
            col(feed.table.entity).alias("entity")
        )
        for feed in _COMPANY_FEEDS
    )
    tickers_df = (
        raw_tickers_df.select(standard_ticker("entity").alias("entity"))
        .distinct()
        .filter(col("entity") != "")
    )
    series_df = (
        read_input(spark, data_dir, INDICATORS.table)
        .groupBy(col("indicator_name").alias("entity"))
        .agg(
            F.max(struct("loaded_at", "endpoint_name", "series_interval")).alias(
                "last_load"
            )
        )
        .select(
            "entity",
            col("last_load.endpoint_name").alias("endpoint"),
            "last_load.series_interval",
        )
    )
    required_df = build_request_manifest(tickers_df, series_df).withColumn(
        "is_listed", lit(False)
    )
    manifest_df = read_input(spark, data_dir, REQUEST_MANIFEST).withColumn(
        "is_listed", lit(True)
    )
    return (
        required_df.unionByName(manifest_df)
        .groupBy(*REQUEST_MANIFEST.columns)
        .agg(F.max("is_listed").alias("is_listed"))
    )
