"""Flatten validated responses into one row per record."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    desc_nulls_last,
    from_json,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    when,
)

from marketloom.jobs import job
from marketloom.operators.keys import first_per_key, has_null
from marketloom.operators.merge import union_all
from marketloom.plans.ingestion.feeds import (
    ALL_FEEDS,
    INCOME,
    INDICATORS,
    ArrayFeed,
    Feed,
    dispatch_by_feed,
)
from marketloom.plans.ingestion.validation import is_ok, read_validated
from marketloom.sources.schemas import API_RESPONSES
from marketloom.sources.warehouse import Warehouse

NULL_KEY_RECORD_ID = ("response_id", "container", "record_no")


def is_record() -> Column:
    """Check whether a flattened row is a record rather than a placeholder for a response with no records."""
    return col("position").isNotNull()


def is_first_response_row() -> Column:
    """Flag the first flattened row of each response, so that responses and records can be counted in one pass."""
    return coalesce("position", lit(0)) == 0


def flatten_responses(validated_df: DataFrame, feed: Feed) -> DataFrame:
    """Explode a feed's responses into one row per record, with typed target columns but no lineage columns.

    Rows also keep the response's columns and ``status``. Responses with no records, including all rejected
    responses, produce one placeholder row each. Only rejected responses keep their ``body``.
    """
    response_columns = feed.response_columns(col("document"))
    prepared_df = validated_df.withColumns(
        {**response_columns, "payloads": when(is_ok(), feed.payloads(col("body")))}
    )
    passthrough_columns = [
        column
        for column in {**API_RESPONSES.columns, **response_columns}
        if column != "body"
    ]
    exploded_df = prepared_df.select(
        *passthrough_columns,
        "status",
        when(~is_ok(), col("body")).alias("body"),
        arrays_zip("records", "payloads").alias("items"),
    ).select(
        *passthrough_columns,
        "status",
        "body",
        posexplode_outer("items").alias("position", "item"),
    )
    record = col("item.records")
    return exploded_df.withColumns(
        {
            "container": record["container"],
            "record_no": record["record_no"],
            "raw_payload": col("item.payloads"),
            **feed.record_columns(record),
        }
    ).drop("item")


def read_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all records from a feed's valid responses, typed by ``flatten_responses``."""
    return flatten_responses(read_validated(spark, data_dir, feed), feed).filter(
        is_record()
    )


def latest_fetch_order() -> list[Column]:
    """Return the sort order for deduplication: latest fetch first, with ties broken by highest response ID."""
    return [desc_nulls_last("fetched_at"), desc_nulls_last("response_id")]


def get_latest_records(records_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest record for each non-null key, matching what a load would keep."""
    return first_per_key(
        records_df.filter(~has_null(feed.table.key)),
        feed.table.key,
        *latest_fetch_order(),
    )


def flatten_keys(validated_df: DataFrame) -> DataFrame:
    """Explode responses like ``flatten_responses``, but for any mix of feeds, extracting only each record's ``key``.

    The key is a struct of ``entity``, ``key_date`` and ``report_type``. It is null if any of the record's
    key columns in the target table would be null.
    """
    passthrough_columns = ("response_id", "feed", "entity", "fetched_at", "status")
    with_entity_df = validated_df.withColumn(
        "key_entity", dispatch_by_feed(lambda feed: feed.key_entity(col("document")))
    )
    exploded_df = with_entity_df.select(
        *passthrough_columns,
        "key_entity",
        posexplode_outer("records").alias("position", "record"),
    )
    has_undated_key = col("feed").isin(
        [feed.name for feed in ALL_FEEDS if not feed.table.has_dated_key]
    )
    has_complete_key = (
        is_record()
        & isnotnull("key_entity")
        & (has_undated_key | isnotnull("record.key_date"))
    )
    key = struct(
        col("key_entity").alias("entity"), "record.key_date", "record.report_type"
    )
    return exploded_df.select(
        *passthrough_columns, "position", when(has_complete_key, key).alias("key")
    )


def null_key_records(flattened_df: DataFrame, feed: ArrayFeed) -> DataFrame:
    """Return the flattened records that cannot be loaded because a key column is null after permissive casting."""
    null_column = coalesce(*[when(isnull(column), column) for column in feed.table.key])
    date_text = feed.date_text(from_json("raw_payload", "map<string, string>"))
    return flattened_df.filter(is_record() & has_null(feed.table.key)).select(
        *NULL_KEY_RECORD_ID,
        "entity",
        null_column.alias("null_column"),
        date_text.alias("date_text"),
        "raw_payload",
    )


@job
def null_key_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine reports and observations with a null ticker or a missing or malformed date.

    Null keys never match in a merge, so every run would insert duplicates of these records. Other records
    in the same response are still loaded.
    """
    rejected_dfs = (
        null_key_records(read_records(spark, data_dir, feed), feed)
        for feed in (INCOME, INDICATORS)
    )
    return Warehouse(spark, output_dir).write(
        "quarantine/null_key_records", union_all(rejected_dfs)
    )
