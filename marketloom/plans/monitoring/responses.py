"""Coverage, load and failure metrics for market-data API calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    max_by,
    min_by,
    struct,
    when,
)

from marketloom.functions.dates import utc_date
from marketloom.jobs import job
from marketloom.operators.sequences import number_runs
from marketloom.plans.ingestion.records import (
    flatten_keys,
    is_record,
    is_first_response_row,
)
from marketloom.plans.ingestion.validation import (
    NO_RESPONSE,
    OK,
    THROTTLED_STATUSES,
    is_ok,
    read_validated,
)
from marketloom.sources.inputs import read_input
from marketloom.sources.schemas import REQUEST_MANIFEST


@job
def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the responses to each manifest request, setting ``needs_retry`` unless the latest was OK."""
    request_key = struct(*REQUEST_MANIFEST.columns).alias("request")
    expected_requests = (
        read_input(spark, data_dir, REQUEST_MANIFEST).select(request_key).distinct()
    )
    response_stats = (
        read_validated(spark, data_dir)
        .groupBy(request_key)
        .agg(
            count("*").alias("response_count"),
            count_if(is_ok()).alias("ok_count"),
            max_by("status", struct("fetched_at", "response_id")).alias("last_status"),
            F.max(when(is_ok(), col("fetched_at"))).alias("last_ok_at"),
        )
    )
    return (
        expected_requests.join(response_stats, "request", "left")
        .select("request.*", "response_count", "ok_count", "last_status", "last_ok_at")
        .fillna({"response_count": 0, "ok_count": 0, "last_status": NO_RESPONSE})
        .withColumn("needs_retry", col("last_status") != OK)
    )


@job
def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful and failed responses, and entities with no successful response, per feed and UTC day."""
    entity_stats = (
        read_validated(spark, data_dir)
        .groupBy("feed", utc_date("fetched_at").alias("run_date"), "entity")
        .agg(count_if(is_ok()).alias("successes"), count_if(~is_ok()).alias("failures"))
    )
    return entity_stats.groupBy("feed", "run_date").agg(
        F.sum("successes").alias("success_count"),
        F.sum("failures").alias("fail_count"),
        count("*").alias("entity_count"),
        count_if(col("successes") == 0).alias("failed_entity_count"),
    )


@job
def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records fetched per feed and entity by outcome: rejected for a null key, staged or superseded."""
    key_counts = (
        flatten_keys(read_validated(spark, data_dir))
        .groupBy("feed", "entity", "key")
        .agg(
            count_if(is_first_response_row() & is_ok()).alias("responses"),
            count_if(is_record()).alias("records"),
        )
    )
    entity_counts = key_counts.groupBy("feed", "entity").agg(
        F.sum("responses").alias("ok_responses"),
        F.sum("records").alias("rows_fetched"),
        F.sum(when(isnull("key"), col("records")).otherwise(0)).alias("rows_null_key"),
        count("key").alias("rows_staged"),
    )
    return entity_counts.withColumn(
        "rows_superseded", expr("rows_fetched - rows_null_key - rows_staged")
    )


@job
def failure_streaks(
    spark: SparkSession, data_dir: str, min_failures: int = 2
) -> DataFrame:
    """Find streaks of consecutive failed responses per feed and entity, with their end and recovery times."""
    responses = read_validated(spark, data_dir).select(
        "feed",
        "entity",
        "fetched_at",
        "response_id",
        "status",
        is_ok().alias("succeeded"),
    )
    runs = number_runs(
        responses, ["feed", "entity"], "fetched_at", "response_id", ["succeeded"]
    )
    sort_key = struct("fetched_at", "response_id")
    streaks = (
        runs.filter("NOT succeeded")
        .groupBy("feed", "entity", "run_no")
        .agg(
            min_by("response_id", sort_key).alias("first_response_id"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("failure_count"),
            count_if(col("status").isin(*THROTTLED_STATUSES)).alias("throttled_count"),
            max_by("status", sort_key).alias("last_status"),
            max_by("next_at", sort_key).alias("recovered_at"),
        )
    )
    return streaks.filter(col("failure_count") >= min_failures).select(
        *("first_response_id", "feed", "entity", "started_at", "ended_at"),
        *("failure_count", "throttled_count", "last_status", "recovered_at"),
    )
