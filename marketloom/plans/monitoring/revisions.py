"""Change history that upserts overwrite: company renames, income restatements and indicator revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from marketloom.jobs import job
from marketloom.operators.changes import diff_batch
from marketloom.operators.sequences import number_runs
from marketloom.plans.ingestion.feeds import INCOME, INDICATORS, OVERVIEW
from marketloom.plans.ingestion.records import get_latest_records, read_records
from marketloom.sources.inputs import read_current
from marketloom.sources.schemas import AMOUNT_COLUMNS

_TRACKED_COLUMNS = ("company_name", "exchange_name", "sector", "industry")


@job
def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each symbol's name, exchange, sector and industry.

    A version is valid until a fetch returns different values. The current version has a null ``valid_to``.
    """
    snapshots = (
        read_records(spark, data_dir, OVERVIEW)
        .groupBy("symbol", "fetched_at")
        .agg(F.max(struct("response_id", *_TRACKED_COLUMNS)).alias("last"))
        .select("symbol", "fetched_at", "last.*")
    )
    return (
        number_runs(
            snapshots, ["symbol"], "fetched_at", "response_id", _TRACKED_COLUMNS
        )
        .groupBy(
            "symbol", col("run_no").cast("int").alias("version_no"), *_TRACKED_COLUMNS
        )
        .agg(
            F.min("fetched_at").alias("valid_from"),
            max_by("next_at", "fetched_at").alias("valid_to"),
            count("*").alias("response_count"),
        )
    )


@job
def income_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored amount that loading the income responses would fill, erase or restate."""
    key = INCOME.table.key
    stored = read_current(spark, data_dir, INCOME.table)
    fetched = get_latest_records(read_records(spark, data_dir, INCOME), INCOME)
    updates = diff_batch(stored, fetched, key, AMOUNT_COLUMNS).filter(isnotnull("old"))
    amount_structs = [
        struct(
            lit(column).alias("amount_name"),
            col(f"old.{column}").alias("old_value"),
            col(f"new.{column}").alias("new_value"),
        )
        for column in AMOUNT_COLUMNS
    ]
    old, new = col("old_value"), col("new_value")
    return (
        updates.select(*key, inline(array(*amount_structs)))
        .filter(~old.eqNullSafe(new))
        .select(
            *key,
            "amount_name",
            when(old.isNull(), "FILLED")
            .when(new.isNull(), "ERASED")
            .otherwise("RESTATED")
            .alias("change_kind"),
            old,
            new,
            try_divide(new - old, F.abs(old)).alias("relative_change"),
        )
    )


@job
def indicator_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the releases of each economic observation: first and latest value, range, and revisions."""
    observation_key = ["indicator_name", "series_interval", "observation_date"]
    releases = (
        read_records(spark, data_dir, INDICATORS)
        .select(
            *observation_key,
            col("observation_value").alias("value"),
            "fetched_at",
            "response_id",
        )
        .dropna(subset=["observation_date", "value"])
    )
    versions = (
        number_runs(releases, observation_key, "fetched_at", "response_id", ["value"])
        .groupBy(*observation_key, "run_no", "value")
        .agg(count("*").alias("releases"), F.min("fetched_at").alias("since"))
    )
    return versions.groupBy(*observation_key).agg(
        min_by("value", "run_no").alias("initial_value"),
        max_by("value", "run_no").alias("latest_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("releases").alias("release_count"),
        (count("*") - 1).alias("revision_count"),
        F.max(when(col("run_no") > 1, col("since"))).alias("last_revised_at"),
    )
