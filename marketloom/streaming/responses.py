"""Streaming ingestion and feed health monitoring for market data API responses."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from marketloom.functions.dates import utc_hour
from marketloom.jobs import job
from marketloom.operators.merge import union_all, upsert
from marketloom.plans.ingestion import validation
from marketloom.plans.ingestion.batch import load_lines
from marketloom.plans.ingestion.feeds import (
    ALL_FEEDS,
    INCOME,
    INDICATORS,
    OVERVIEW,
    PRICES,
    Feed,
)
from marketloom.plans.ingestion.loader import load_responses, raw_table
from marketloom.plans.ingestion.reports import LoadReport
from marketloom.plans.monitoring.stored import common_key, table_name_column
from marketloom.session import run_concurrently
from marketloom.sources.inputs import read_input
from marketloom.sources.landing import LINE_SCHEMA, parse_lines
from marketloom.sources.schemas import API_RESPONSES, BAR_KEY, BAR_VALUE_COLUMNS
from marketloom.sources.scratch import cached
from marketloom.sources.warehouse import Warehouse
from marketloom.streaming.arrivals import FileStream, open_file_stream

FEED_HEALTH_TABLE = "audit/feed_health"
_STATUS_GROUPS = {
    "passed_count": (validation.PASSED,),
    "throttled_count": validation.THROTTLED_STATUSES,
    "transport_count": (validation.NO_RESPONSE, validation.HTTP_ERROR),
    "malformed_count": (validation.BAD_JSON, validation.BAD_SHAPE),
}


def start_ingestion(
    stream: FileStream,
    warehouse: Warehouse,
    feeds: Sequence[Feed] = ALL_FEEDS,
    stored_dir: str | None = None,
) -> StreamingQuery:
    """Stream Parquet response files into the raw tables of ``feeds``, using the same loader as the batch jobs.

    New tables are seeded from the existing tables in ``stored_dir``, if given.
    """
    return _route_by_feed(
        stream,
        stream.read(API_RESPONSES.ddl),
        load_responses,
        warehouse,
        feeds,
        stored_dir,
    )


def start_json_ingestion(
    stream: FileStream,
    warehouse: Warehouse,
    feeds: Sequence[Feed] = ALL_FEEDS,
    stored_dir: str | None = None,
) -> StreamingQuery:
    """Like ``start_ingestion``, but for a JSON Lines landing directory partitioned by feed."""
    return _route_by_feed(
        stream,
        parse_lines(stream.read(LINE_SCHEMA, "text")),
        load_lines,
        warehouse,
        feeds,
        stored_dir,
    )


def _route_by_feed(
    stream: FileStream,
    responses: DataFrame,
    loader: Callable[..., LoadReport],
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    stored_dir: str | None,
) -> StreamingQuery:
    seed_tables = {
        feed: read_input(stream.spark, stored_dir, feed.table) if stored_dir else None
        for feed in feeds
    }

    def load_feeds(batch: DataFrame) -> None:
        run_concurrently(
            stream.spark,
            *[
                partial(loader, feed, batch, warehouse, seed_tables[feed])
                for feed in feeds
            ],
        )

    return stream.start(
        responses.filter(col("feed").isin([feed.name for feed in feeds])), load_feeds
    )


@job
def stream_ingest_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Stream landed responses into the price table and return each bar with its response ID and fetch time."""
    warehouse = Warehouse(spark, output_dir)
    stream = open_file_stream(warehouse, "prices", data_dir, API_RESPONSES, landing_dir)
    start_ingestion(stream, warehouse, [PRICES], data_dir).awaitTermination()
    return (
        raw_table(warehouse, PRICES)
        .read()
        .select(*BAR_KEY, *BAR_VALUE_COLUMNS, "response_id", "fetched_at")
    )


@job
def stream_ingest_fundamentals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Stream landed responses into the company, income and indicator tables and return a summary of each row."""
    value_columns = {
        OVERVIEW: "market_capitalization",
        INCOME: "total_revenue",
        INDICATORS: "observation_value",
    }
    warehouse = Warehouse(spark, output_dir)
    stream = open_file_stream(
        warehouse, "fundamentals", data_dir, API_RESPONSES, landing_dir
    )
    start_ingestion(stream, warehouse, list(value_columns), data_dir).awaitTermination()
    return union_all(
        raw_table(warehouse, feed)
        .read()
        .select(
            table_name_column(feed.table),
            *common_key(feed.table),
            col(name).alias("main_value"),
            "response_id",
        )
        for feed, name in value_columns.items()
    )


def aggregate_hourly_health(responses: DataFrame) -> DataFrame:
    """Count a batch or stream of prevalidated responses by feed, UTC fetch hour and status.

    ``alert`` is true when at least two responses, and more than 25% of that hour's total, failed validation.
    """
    counts = responses.groupBy(
        "feed", utc_hour("fetched_at").alias("window_start")
    ).agg(
        count("*").alias("response_count"),
        *[
            count_if(col("status").isin(*statuses)).alias(name)
            for name, statuses in _STATUS_GROUPS.items()
        ],
    )
    failure_count = col("response_count") - col("passed_count")
    return counts.withColumn(
        "alert", (failure_count >= 2) & (failure_count * 4 > col("response_count"))
    )


def start_feed_health(
    stream: FileStream, warehouse: Warehouse, repeats_within: str | None = "30 days"
) -> StreamingQuery:
    """Start the query that updates the hourly feed health table, counting each response once.

    Spark's state store holds one row of counts per feed and hour. Each micro-batch emits updated totals for the
    affected hours, so writes are idempotent. Responses are deduplicated by ID within the ``repeats_within`` watermark,
    which uses arrival time rather than fetch time. Pass None if the source has no duplicates.
    """

    def upsert_health(updates: DataFrame) -> None:
        table = warehouse.table(FEED_HEALTH_TABLE)
        with cached(updates):
            merged = (
                upsert(table.read(), updates, ["feed", "window_start"])
                if table.exists
                else updates
            )
            table.stage(merged.repartition("feed")).publish()

    prevalidated = validation.prevalidate_responses(stream.read(API_RESPONSES.ddl))
    statuses = prevalidated.select("response_id", "feed", "fetched_at", "status")
    if repeats_within:
        watermarked = statuses.withColumn(
            "arrived_at", current_timestamp()
        ).withWatermark("arrived_at", repeats_within)
        statuses = watermarked.dropDuplicatesWithinWatermark(["response_id"])
    return stream.start(aggregate_hourly_health(statuses), upsert_health)


@job
def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    repeats_within: str | None = None,
) -> DataFrame:
    """Stream landed responses into hourly passed, throttled, failed and malformed counts per feed.

    IDs are unique in the input table. If ``landing_dir`` may have duplicates, set ``repeats_within``, e.g. "30 days".
    """
    warehouse = Warehouse(spark, output_dir)
    stream = open_file_stream(
        warehouse, "feed_health", data_dir, API_RESPONSES, landing_dir
    )
    start_feed_health(stream, warehouse, repeats_within).awaitTermination()
    return warehouse.read(FEED_HEALTH_TABLE)
