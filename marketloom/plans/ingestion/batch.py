"""Batch ingestion jobs that load a single feed, or all feeds from a landing directory."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from marketloom.jobs import job
from marketloom.operators.merge import union_all
from marketloom.plans.ingestion.feeds import (
    FEEDS_BY_NAME,
    INCOME,
    INDICATORS,
    OVERVIEW,
    PRICES,
    Feed,
)
from marketloom.plans.ingestion.loader import load_responses, raw_table, stage_load
from marketloom.plans.ingestion.reports import LoadReport
from marketloom.plans.ingestion.validation import read_responses
from marketloom.session import run_concurrently
from marketloom.sources.inputs import read_input
from marketloom.sources.landing import land_responses, read_landed
from marketloom.sources.schemas import API_RESPONSES
from marketloom.sources.scratch import cached, new_scratch_dir
from marketloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def ingest_feed(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    output_dir: str | None = None,
    entities: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert a feed's landed responses into its raw table and return the table.

    ``entities`` filters the responses by requested entity. The latest fetch of a key overwrites the entire
    stored row, including with nulls. Rejected responses and rows are quarantined.
    """
    responses_df = read_responses(spark, data_dir)
    if entities is not None:
        entity_names = [entities] if isinstance(entities, str) else list(entities)
        responses_df = responses_df.filter(col("entity").isin(entity_names))
    warehouse = Warehouse(spark, output_dir)
    load_responses(
        feed, responses_df, warehouse, read_input(spark, data_dir, feed.table)
    )
    return raw_table(warehouse, feed).read().select(*feed.table.columns)


@job
def ingest_daily_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert daily prices, keeping one bar per requested ticker and trading day."""
    return ingest_feed(spark, data_dir, PRICES, output_dir, tickers)


@job
def ingest_company_overview(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert company overviews, keeping the latest snapshot per symbol."""
    return ingest_feed(spark, data_dir, OVERVIEW, output_dir, tickers)


@job
def ingest_income_statements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tickers: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert annual and quarterly income statements into one table. Restatements overwrite earlier reports."""
    return ingest_feed(spark, data_dir, INCOME, output_dir, tickers)


@job
def ingest_economic_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    indicators: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert economic indicators, keeping one value per series and date. Revisions overwrite earlier values."""
    return ingest_feed(spark, data_dir, INDICATORS, output_dir, indicators)


def load_landed_feeds(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    feeds: Sequence[str] = tuple(FEEDS_BY_NAME),
    stored_dir: str | None = None,
) -> DataFrame:
    """Load feeds concurrently from a landing directory and return one summary row per target table.

    New tables are seeded from the tables in ``stored_dir``, if given. If a feed fails, the others are still
    published, and all errors are then raised as an ``ExceptionGroup``.
    """
    warehouse = Warehouse(spark, output_dir)
    failures = []

    def load_feed(feed: Feed) -> DataFrame | None:
        try:
            stored_df = (
                read_input(spark, stored_dir, feed.table) if stored_dir else None
            )
            report = load_lines(
                feed, read_landed(spark, landing_dir, feed.name), warehouse, stored_df
            )
            return _summarize_table(warehouse, feed, report)
        except Exception as error:
            logger.exception("Feed %s failed", feed.name)
            error.add_note(f"Raised while loading feed {feed.name}")
            failures.append(error)
            return None

    summaries = run_concurrently(
        spark, *[partial(load_feed, FEEDS_BY_NAME[name]) for name in feeds]
    )
    if failures:
        raise ExceptionGroup(
            f"{len(failures)} of {len(feeds)} feeds failed; the others are loaded",
            failures,
        )
    return union_all(summaries)


def load_lines(
    feed: Feed, lines: DataFrame, warehouse: Warehouse, stored: DataFrame | None = None
) -> LoadReport:
    """Load a feed from parsed landing file lines and quarantine the malformed lines."""
    with cached(lines.filter(col("feed") == feed.name)) as feed_lines_df:
        responses_df = feed_lines_df.filter(isnull("unreadable_line")).select(
            *API_RESPONSES.columns
        )
        staged_load = stage_load(feed, responses_df, warehouse, stored)
        malformed_df = (
            feed_lines_df.select("source_file", "unreadable_line").dropna().distinct()
        )
        quarantine_table = warehouse.table(f"quarantine/{feed.name}_lines")
        if not quarantine_table.exists or not malformed_df.isEmpty():
            quarantine_table.append_missing(malformed_df, malformed_df.columns)
    return staged_load.publish()


def _summarize_table(warehouse: Warehouse, feed: Feed, report: LoadReport) -> DataFrame:
    return (
        raw_table(warehouse, feed)
        .read()
        .select(
            lit(feed.name).alias("feed"),
            lit(feed.table.name).alias("target_table"),
            lit(report.success_count).cast("bigint").alias("success_count"),
            lit(report.fail_count).cast("bigint").alias("fail_count"),
            count("*").alias("table_rows"),
            count_if(col("ingestion_id") == report.run.ingestion_id).alias(
                "loaded_rows"
            ),
            count_distinct(feed.table.entity).alias("entity_count"),
            F.max(feed.table.date_column).alias("last_date"),
        )
    )


@job
def ingest_all_feeds_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land all responses as JSON files, load the four feeds from them, and summarize each resulting table."""
    landing_dir = new_scratch_dir(spark, "landing").path
    land_responses(read_input(spark, data_dir, API_RESPONSES), landing_dir)
    return load_landed_feeds(
        spark, landing_dir, Warehouse(spark, output_dir).root.path, stored_dir=data_dir
    )
