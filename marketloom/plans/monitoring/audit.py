"""Audit trail for the daily loads."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from marketloom.functions.dates import utc_date
from marketloom.jobs import job
from marketloom.operators.keys import has_null
from marketloom.operators.merge import union_all
from marketloom.plans.ingestion.feeds import ALL_FEEDS, FEEDS_BY_NAME, dispatch_by_feed
from marketloom.plans.ingestion.records import (
    flatten_keys,
    is_record,
    is_first_response_row,
)
from marketloom.plans.ingestion.validation import (
    is_ok,
    read_responses,
    validate_responses,
)
from marketloom.plans.monitoring.stored import common_key, table_name_column
from marketloom.sources.inputs import read_input
from marketloom.sources.warehouse import Warehouse

AUDIT_TABLE = "audit/loads"
FETCHED_KEYS_TABLE = "audit/fetched_keys"


def fetched_keys(responses: DataFrame) -> DataFrame:
    """Return the keys fetched on each UTC day, with rejection counts. Each ``response_id`` appears on one row."""
    flattened = flatten_keys(
        validate_responses(responses.filter(col("feed").isin(*FEEDS_BY_NAME)))
    )
    return flattened.groupBy(
        dispatch_by_feed(lambda feed: lit(feed.table.name)).alias("table_name"),
        "key",
        utc_date("fetched_at").alias("run_date"),
        when(is_first_response_row(), col("response_id")).alias("response_id"),
    ).agg(
        count_if(~is_ok()).alias("responses"),
        count_if(is_record() & isnull("key")).alias("rows"),
    )


def build_audit_entries(
    fetched: DataFrame, stored_by_feed: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the daily counts from upserting ``fetched_keys`` into each feed's stored table in date order.

    Rather than replaying each load, a key counts as an insert on the first day it appears and as an update
    on each later day it appears. Stored keys are treated as predating every load.
    """
    existing_keys = union_all(
        stored_by_feed[feed.name]
        .filter(~has_null(feed.table.key))
        .select(
            table_name_column(feed.table), struct(*common_key(feed.table)).alias("key")
        )
        for feed in ALL_FEEDS
    )
    daily_keys = (
        fetched.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy("table_name", "key", "run_date")
        .agg(F.sum("responses").alias("responses"), F.sum("rows").alias("rows"))
        .withColumn(
            "day_no",
            row_number().over(
                Window.partitionBy("table_name", "key").orderBy("run_date")
            ),
        )
    )
    daily_counts = daily_keys.groupBy("run_date", "table_name").agg(
        count_if(isnotnull("key") & (col("day_no") == 1)).alias("inserted_count"),
        count_if(isnotnull("key") & (col("day_no") > 1)).alias("updated_count"),
        F.sum("responses").alias("rejected_responses"),
        F.sum("rows").alias("rejected_rows"),
    )
    keys_after = F.sum("inserted_count").over(
        Window.partitionBy("table_name").orderBy("run_date")
    )
    return daily_counts.withColumn("keys_after", keys_after).filter(
        isnotnull("run_date")
    )


@job
def load_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append one entry per daily run and table to the audit trail, and return the trail.

    Each entry counts inserted and updated keys, and rejected responses and rows. Parsing is incremental: responses
    already processed are skipped. Late-arriving responses update the affected entries without duplicating them.
    """
    warehouse = Warehouse(spark, output_dir)
    keys_table = warehouse.table(FETCHED_KEYS_TABLE)
    responses = read_responses(spark, data_dir)
    if keys_table.exists:
        responses = responses.join(keys_table.read(), "response_id", "left_anti")
    stored_by_feed = {
        feed.name: read_input(spark, data_dir, feed.table) for feed in ALL_FEEDS
    }
    return warehouse.write(
        AUDIT_TABLE,
        build_audit_entries(keys_table.append(fetched_keys(responses)), stored_by_feed),
    )
