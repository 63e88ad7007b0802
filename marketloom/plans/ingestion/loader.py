"""Load pipeline shared by all feeds: validate, quarantine, stage, merge, check the key and publish.

In addition to the stored table's columns, a published raw table has each row's source ``response_id`` and
``fetched_at`` (null for rows seeded from the stored table), plus ``payload``, a parsed, queryable copy of
``raw_payload``. The latest fetch of a key always takes precedence, so loads are idempotent and the result
does not depend on how responses are batched or the order in which they arrive.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    lit,
    try_parse_json,
    when,
)
from pyspark.sql.types import StructType

from marketloom.operators.keys import first_per_key, has_null, get_superseded_rows
from marketloom.operators.merge import conform_to_schema, merge_versions
from marketloom.plans.ingestion.feeds import ArrayFeed, Feed
from marketloom.plans.ingestion.lineage import IngestionRun
from marketloom.plans.ingestion.records import (
    NULL_KEY_RECORD_ID,
    flatten_responses,
    is_record,
    latest_fetch_order,
    null_key_records,
    is_first_response_row,
)
from marketloom.plans.ingestion.reports import LoadReport, record_load
from marketloom.plans.ingestion.validation import is_ok, validate_responses
from marketloom.session import run_concurrently
from marketloom.sources.schemas import API_RESPONSES
from marketloom.sources.scratch import cached
from marketloom.sources.warehouse import StagedVersion, Table, Warehouse

_PROVENANCE_COLUMNS = ("response_id", "fetched_at")


@dataclass(frozen=True)
class StagedLoad:
    """A load that is written and validated but not yet published. ``version`` is None if the table is unchanged."""

    warehouse: Warehouse
    report: LoadReport
    version: StagedVersion | None

    def publish(self, run_name: str | None = None) -> LoadReport:
        """Publish the staged version, if any, marking ``run_name`` as finished, then save and return the report."""
        if self.version:
            self.version.publish(run_name)
        record_load(self.warehouse, self.report)
        return self.report


def raw_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the raw table that a feed loads into."""
    return warehouse.table(f"raw/{feed.table.name}", feed.table.entity, feed.period())


def load_responses(
    feed: Feed,
    responses: DataFrame,
    warehouse: Warehouse,
    stored: DataFrame | None = None,
) -> LoadReport:
    """Stage a load and publish it immediately."""
    return stage_load(feed, responses, warehouse, stored).publish()


def stage_load(
    feed: Feed,
    responses: DataFrame,
    warehouse: Warehouse,
    stored: DataFrame | None = None,
) -> StagedLoad:
    """Run every load step except publishing. Responses from other feeds are ignored.

    The initial load seeds the table from ``stored``, if given. Incremental loads merge into the
    published table and rewrite only the affected partitions.
    """
    table = raw_table(warehouse, feed)
    validated_df = validate_responses(
        responses.filter(col("feed") == feed.name), [feed]
    )
    with cached(flatten_responses(validated_df, feed)) as flattened_df:
        report, partitions = _count(flattened_df, feed, table, IngestionRun())
        steps = [
            lambda: _stage_merge(flattened_df, feed, table, stored, report, partitions)
        ]
        if report.fail_count or not table.exists:
            steps.append(lambda: _quarantine_responses(flattened_df, feed, warehouse))
        if isinstance(feed, ArrayFeed) and (report.null_key_rows or not table.exists):
            steps.append(lambda: _quarantine_null_keys(flattened_df, feed, warehouse))
        if stored is not None and not table.exists:
            steps.append(lambda: _quarantine_stored_rows(stored, feed, warehouse))
        version, *_ = run_concurrently(warehouse.spark, *steps)
    return StagedLoad(warehouse, report, version)


def _is_loadable(feed: Feed) -> Column:
    return is_record() & ~has_null(feed.table.key)


def _count(
    flattened_df: DataFrame, feed: Feed, table: Table, run: IngestionRun
) -> tuple[LoadReport, list[str]]:
    """Compute the load report and collect the affected partitions (bounded by the number of buckets and periods)."""
    is_loadable = _is_loadable(feed)
    *counts, partitions = flattened_df.agg(
        count_if(is_first_response_row() & is_ok()),
        count_if(~is_ok()),
        count_if(is_loadable),
        count_if(is_record() & ~is_loadable),
        collect_set(when(is_loadable, table.partition)),
    ).first()
    return LoadReport(feed.name, run, *counts), partitions


def _stage_merge(
    flattened_df: DataFrame,
    feed: Feed,
    table: Table,
    stored: DataFrame | None,
    report: LoadReport,
    partitions: list[str],
) -> StagedVersion | None:
    if table.exists and not report.staged_rows:
        return None
    key_columns = feed.table.key

    def deduplicate(df: DataFrame) -> DataFrame:
        return first_per_key(df, key_columns, *latest_fetch_order(), desc("loaded_at"))

    target_df = (
        table.read(partitions).drop("payload")
        if table.exists
        else _get_initial_rows(stored, feed, table)
    )
    records_df = report.run.stamp(flattened_df.filter(_is_loadable(feed)))
    batch_df = conform_to_schema(
        records_df.select(*feed.table.columns, *_PROVENANCE_COLUMNS), target_df.schema
    )
    if table.exists:
        merged_df = merge_versions(
            target_df, batch_df, key_columns, deduplicate, report.staged_rows
        )
    else:
        # The stored table may contain duplicate keys, so deduplicate all of it together with the batch.
        merged_df = deduplicate(
            target_df.unionByName(batch_df) if report.staged_rows else target_df
        )
    if "raw_payload" in feed.table.columns:
        merged_df = merged_df.withColumn("payload", try_parse_json("raw_payload"))
    return table.stage(merged_df, partitions).check_key(key_columns)


def _get_initial_rows(stored: DataFrame | None, feed: Feed, table: Table) -> DataFrame:
    schema = StructType.fromDDL(feed.table.ddl)
    initial_df = (
        table.spark.createDataFrame([], schema)
        if stored is None
        else conform_to_schema(stored, schema)
    )
    null_provenance = {
        column: lit(None).cast(API_RESPONSES.columns[column])
        for column in _PROVENANCE_COLUMNS
    }
    return initial_df.filter(~has_null(feed.table.key)).withColumns(null_provenance)


def _quarantine_responses(
    flattened_df: DataFrame, feed: Feed, warehouse: Warehouse
) -> None:
    rejected_df = (
        flattened_df.filter(~is_ok())
        .select(*API_RESPONSES.columns, "status")
        .distinct()
    )
    warehouse.table(f"quarantine/{feed.name}_responses").append_missing(
        rejected_df, ["response_id"]
    )


def _quarantine_null_keys(
    flattened_df: DataFrame, feed: ArrayFeed, warehouse: Warehouse
) -> None:
    rejected_df = null_key_records(flattened_df, feed).distinct()
    warehouse.table(f"quarantine/{feed.name}_null_keys").append_missing(
        rejected_df, NULL_KEY_RECORD_ID
    )


def _quarantine_stored_rows(
    stored: DataFrame, feed: Feed, warehouse: Warehouse
) -> None:
    warehouse.write(
        f"quarantine/{feed.name}_stored_rows",
        get_superseded_rows(stored, feed.table.key),
    )
