"""Landing directory for market data API responses, stored as JSON Lines and partitioned by feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    isnotnull,
    lit,
    trim,
    when,
)

from marketloom.operators.keys import has_null
from marketloom.sources.files import Location
from marketloom.sources.schemas import API_RESPONSES

LINE_SCHEMA = "value string, feed string"
# Spark's default JSON format would truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_REQUIRED_FIELDS = ("response_id", "entity", "endpoint", "fetched_at")


def land_responses(responses: DataFrame, landing_dir: str) -> None:
    """Append responses to the landing directory, partitioned as ``feed=<name>``."""
    writer = responses.write.mode("append").partitionBy("feed")
    writer.options(timestampFormat=_TIMESTAMP_FORMAT, timeZone="UTC").json(landing_dir)


def read_landed(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    """Read and parse one feed's landed lines. Return an empty DataFrame if the feed has no directory."""
    landing = Location(spark, landing_dir)
    if not landing.exists():
        raise FileNotFoundError(f"There is no landing folder {landing_dir}")
    feed_dir = landing / f"feed={feed}"
    lines = spark.read.option("recursiveFileLookup", True).text(
        [feed_dir.path] if feed_dir.exists() else []
    )
    return parse_lines(lines.select("value", lit(feed).alias("feed"), "_metadata"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse a batch or stream of ``LINE_SCHEMA`` into the response columns, ``source_file`` and ``unreadable_line``.

    ``unreadable_line`` contains the raw line if it isn't a JSON object matching the schema or lacks a required
    field, and is null otherwise. Blank lines are skipped.
    """
    fields = [
        f"{column} {data_type}"
        for column, data_type in API_RESPONSES.columns.items()
        if column != "feed"
    ]
    response = from_json(
        "value",
        ", ".join([*fields, "broken string"]),
        {"columnNameOfCorruptRecord": "broken"},
    )
    parsed = lines.filter(trim("value") != "").select(
        "value",
        "feed",
        col("_metadata.file_path").alias("source_file"),
        inline(array(response)),
    )
    corrupt_record = when(
        isnotnull("broken") | has_null(_REQUIRED_FIELDS), col("value")
    )
    return parsed.select(
        *API_RESPONSES.columns, "source_file", corrupt_record.alias("unreadable_line")
    )
