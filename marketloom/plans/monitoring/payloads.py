"""Field backfills, schema drift detection and type coercion checks on raw JSON payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    transform,
    try_parse_json,
    when,
)

from marketloom.functions.payloads import (
    member,
    get_number_field,
    get_string_field,
    string_value,
)
from marketloom.jobs import job
from marketloom.operators.keys import has_null
from marketloom.operators.merge import union_all
from marketloom.plans.ingestion.feeds import (
    INCOME,
    INDICATORS,
    OVERVIEW,
    Feed,
    dispatch_by_feed,
)
from marketloom.plans.ingestion.records import is_record
from marketloom.plans.ingestion.validation import read_validated
from marketloom.plans.monitoring.stored import table_name_column
from marketloom.sources.inputs import read_current, read_input
from marketloom.sources.schemas import COMPANY_OVERVIEW
from marketloom.sources.scratch import materialize


@job
def payload_field_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract unmapped company fields from the stored payloads into typed columns, without refetching."""
    companies = read_current(spark, data_dir, COMPANY_OVERVIEW)
    payload = col("payload")
    listings = col("listings")
    return (
        companies.withColumn("payload", try_parse_json("raw_payload"))
        .withColumn("listings", member(payload, "Listings", as_type="array<variant>"))
        .select(
            "symbol",
            get_string_field(payload, "Description").alias("description"),
            get_number_field(payload, "SharesOutstanding").alias("shares_outstanding"),
            get_number_field(payload, "DividendYield").alias("dividend_yield"),
            get_number_field(payload, "Ratings", "buy").alias("buy_ratings"),
            array_size(listings).alias("listing_count"),
            get(array_compact(transform(listings, string_value)), 0).alias(
                "first_listing"
            ),
        )
    )


@job
def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count field occurrences in each feed's records to detect new, removed and unmapped fields."""
    records = read_validated(spark, data_dir).select(
        "feed", "fetched_at", posexplode_outer("records").alias("position", "record")
    )
    fields = records.filter(is_record()).select(
        "feed",
        "fetched_at",
        posexplode_outer("record.members").alias("place", "member_name", "value"),
    )
    # Count each record once: on its first field, or under a null field name if it has no fields.
    field_stats = materialize(
        fields.groupBy("feed", "member_name").agg(
            count("*").alias("present_count"),
            count_if(isnull("value")).alias("null_count"),
            count_if(coalesce("place", lit(0)) == 0).alias("records"),
            F.min("fetched_at").alias("first_seen_at"),
            F.max("fetched_at").alias("last_seen_at"),
        )
    )
    totals = field_stats.groupBy("feed").agg(F.sum("records").alias("feed_records"))
    return (
        field_stats.filter(isnotnull("member_name"))
        .join(totals, "feed")
        .select(
            *("feed", "member_name", "present_count", "null_count"),
            (col("feed_records") - col("present_count")).alias("absent_count"),
            *("first_seen_at", "last_seen_at"),
            dispatch_by_feed(
                lambda feed: col("member_name").isin(*feed.members.values())
            ).alias("is_mapped"),
        )
    )


@job
def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source strings that were coerced to null in each stored numeric and date column."""
    feeds = (OVERVIEW, INCOME, INDICATORS)
    losses = union_all(
        _find_unparsed_values(read_input(spark, data_dir, feed.table), feed)
        for feed in feeds
    )
    return losses.groupBy("table_name", "column_name", "source_text").agg(
        count("*").alias("loss_count"), count_distinct("entity").alias("entity_count")
    )


def _find_unparsed_values(df: DataFrame, feed: Feed) -> DataFrame:
    typed_fields = {
        column: field
        for column, field in feed.members.items()
        if feed.table.columns[column] != "string"
    }
    column_structs = [
        struct(
            lit(column).alias("column_name"),
            when(isnull(column), get_string_field(col("payload"), field)).alias(
                "source_text"
            ),
        )
        for column, field in typed_fields.items()
    ]
    return (
        df.filter(has_null(list(typed_fields)))
        .withColumn("payload", try_parse_json("raw_payload"))
        .select(
            table_name_column(feed.table),
            col(feed.table.entity).alias("entity"),
            inline(array(*column_structs)),
        )
        .filter(isnotnull("source_text"))
    )
