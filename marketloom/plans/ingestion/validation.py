"""Validate API responses before loading.

Prevalidation runs response-level checks; validation then checks the records. Both are projections,
so they need no shuffle. Avoid filtering on their columns before the rows are written, cached or
aggregated: Spark would push the filter below the projection and reparse each body for every check.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    forall,
    isnull,
    lit,
    size,
    transform,
    try_parse_json,
    unix_date,
    when,
)

from marketloom.functions.payloads import has_field, get_string_field
from marketloom.jobs import job
from marketloom.plans.ingestion.feeds import ALL_FEEDS, Feed, dispatch_by_feed
from marketloom.sources.inputs import read_input
from marketloom.sources.schemas import ANNUAL, API_RESPONSES
from marketloom.sources.warehouse import Warehouse

# Statuses in evaluation order. The first match takes precedence.
NO_RESPONSE = "NO_RESPONSE"
HTTP_ERROR = "HTTP_ERROR"
BAD_JSON = "BAD_JSON"
INFORMATION = "INFORMATION"
NOTE = "NOTE"
BAD_SHAPE = "BAD_SHAPE"
PASSED = "PASSED"
EMPTY = "EMPTY"
BAD_VALUE = "BAD_VALUE"
DUPLICATE_KEY = "DUPLICATE_KEY"
OK = "OK"

# Top-level JSON fields that the API uses to signal throttling.
THROTTLE_FIELDS = {INFORMATION: "Information", NOTE: "Note"}
THROTTLED_STATUSES = tuple(THROTTLE_FIELDS)


def prevalidate_responses(
    responses: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Add the parsed body as ``document``, and a ``status`` from NO_RESPONSE to PASSED."""
    document = col("document")
    status = (
        when(isnull("http_status"), NO_RESPONSE)
        .when(col("http_status").between(400, 599), HTTP_ERROR)
        .when(document.isNull(), BAD_JSON)
    )
    for throttle_status, field_name in THROTTLE_FIELDS.items():
        status = status.when(has_field(document, field_name), throttle_status)
    status = status.when(
        dispatch_by_feed(lambda feed: feed.has_shape(document), feeds), PASSED
    ).otherwise(BAD_SHAPE)
    return responses.withColumn("document", try_parse_json("body")).withColumn(
        "status", status
    )


def validate_responses(
    responses: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Prevalidate responses and replace PASSED with a final ``status``. Only OK responses have ``records``."""
    passed = col("status") == PASSED
    records = dispatch_by_feed(lambda feed: feed.records(col("body")), feeds)
    return (
        prevalidate_responses(responses, feeds)
        .withColumn("records", when(passed, records))
        .withColumn("keys", array_compact(transform("records", _encode_record_key)))
        .withColumn(
            "status",
            when(passed, dispatch_by_feed(_validation_status, feeds)).otherwise(
                col("status")
            ),
        )
        .withColumn("records", when(is_ok(), col("records")))
        .drop("keys")
    )


def is_ok() -> Column:
    """Return a predicate that matches responses that passed validation."""
    return col("status") == OK


def _encode_record_key(record: Column) -> Column:
    # Encode date and report type as one integer: Spark deduplicates numbers by hashing but compares structs pairwise.
    return unix_date(record["key_date"]) * 2 + record["report_type"].eqNullSafe(
        ANNUAL
    ).cast("int")


def _validation_status(feed: Feed) -> Column:
    records = col("records")
    status = when(records.isNull() | ~forall(records, feed.is_sound), BAD_VALUE)
    if not feed.may_be_empty:
        status = status.when(size(records) == 0, EMPTY)
    if feed.table.has_dated_key:
        has_entity = feed.key_entity(col("document")).isNotNull()
        status = status.when(
            (size(array_distinct("keys")) < size("keys")) & has_entity, DUPLICATE_KEY
        )
    return status.otherwise(OK)


def read_responses(
    spark: SparkSession, data_dir: str, feed: Feed | None = None
) -> DataFrame:
    """Read the landed responses for one feed, or for all feeds by default."""
    responses = read_input(spark, data_dir, API_RESPONSES, spread=True)
    return responses if feed is None else responses.filter(col("feed") == feed.name)


def read_validated(
    spark: SparkSession, data_dir: str, feed: Feed | None = None
) -> DataFrame:
    """Read the landed responses for one or all feeds, adding their validation status and parsed records."""
    return validate_responses(
        read_responses(spark, data_dir, feed), [feed] if feed else ALL_FEEDS
    )


@job
def response_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every landed response for transport errors, malformed JSON, throttling and an unexpected structure.

    ``message`` holds the API's message for throttled requests.
    """
    messages = [
        when(
            col("status") == throttle_status,
            get_string_field(col("document"), field_name),
        )
        for throttle_status, field_name in THROTTLE_FIELDS.items()
    ]
    prevalidated = prevalidate_responses(read_responses(spark, data_dir))
    return prevalidated.select(
        "response_id", "feed", "entity", "status", coalesce(*messages).alias("message")
    )


@job
def response_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every landed response and write it, including its body, to the accepted or rejected table.

    An invalid record rejects its entire response but no others. ``record_count`` is 0 for rejected responses.
    """
    validated = read_validated(spark, data_dir).select(
        *API_RESPONSES.columns,
        coalesce(array_size("records"), lit(0)).alias("record_count"),
        when(~is_ok(), col("status")).alias("status"),
    )
    warehouse = Warehouse(spark, output_dir)
    accepted, rejected = warehouse.table(
        "bronze/accepted_responses"
    ).stage_with_rejects(
        validated, "status", warehouse.table("quarantine/rejected_responses")
    )
    published = rejected.publish().unionByName(
        accepted.publish().withColumn("status", lit(OK))
    )
    return published.select("response_id", "feed", "entity", "status", "record_count")
