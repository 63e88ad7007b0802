"""Incrementally index filings as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from marketloom.jobs import job
from marketloom.operators.merge import upsert
from marketloom.plans.documents.store import CHUNK_LABELS, apply_chunk_updates
from marketloom.plans.ingestion.filings import latest_fetches
from marketloom.plans.layers.filings import extract_text
from marketloom.session import run_concurrently
from marketloom.sources.schemas import FILING_DOCUMENTS
from marketloom.sources.scratch import cached
from marketloom.sources.warehouse import Table, Warehouse
from marketloom.streaming.arrivals import FileStream, open_file_stream

CHUNKS_TABLE = "index/filing_chunks"
FETCHES_TABLE = "index/filing_fetches"
_FETCH_COLUMNS = ("filing_id", "fetched_at", "content_hash")


def _filter_newer_fetches(fetches: DataFrame, state_table: Table) -> DataFrame:
    """Return cleaned fetches that are new or newer than the indexed ones, flagging unchanged text as ``same_text``."""
    latest = latest_fetches(fetches)
    if state_table.exists:
        state = state_table.read(state_table.partitions_of(fetches)[0]).toDF(
            "filing_id", "old_fetched_at", "old_hash"
        )
        latest = latest.join(state, "filing_id", "left").filter(
            "old_fetched_at IS NULL OR old_fetched_at < fetched_at"
        )
    else:
        latest = latest.withColumn("old_hash", lit(None))
    same_text = col("content_hash").eqNullSafe(col("old_hash")).alias("same_text")
    return extract_text(latest).select(
        "filing_id", "fetched_at", *CHUNK_LABELS, "clean_text", same_text
    )


def index_filings(fetches: DataFrame, warehouse: Warehouse) -> None:
    """Update the stored chunks from each filing's latest fetch, embedding only new or changed text.

    A state table tracks the latest fetch of every filing, including blank ones, so that a stale fetch can't
    restore deleted chunks. In both tables, only the buckets containing the batch's filings are read and rewritten.
    """
    chunks_table, state_table = (
        warehouse.table(name, "filing_id") for name in (CHUNKS_TABLE, FETCHES_TABLE)
    )
    with cached(_filter_newer_fetches(fetches, state_table)) as updates:
        buckets, row_count = chunks_table.partitions_of(updates)
        if state_table.exists and not row_count:
            return
        chunks = apply_chunk_updates(
            chunks_table.read(buckets) if state_table.exists else None,
            updates,
            row_count,
        )
        new_state = updates.select(*_FETCH_COLUMNS)
        if state_table.exists:
            new_state = upsert(state_table.read(buckets), new_state, ["filing_id"])
        staged_versions = run_concurrently(
            warehouse.spark,
            lambda: chunks_table.stage(chunks, buckets),
            lambda: state_table.stage(new_state, buckets),
        )
    # Publish the chunks first: if the job fails between commits, the replayed batch still treats its fetches as newer.
    for version in staged_versions:
        version.publish()


def start_filing_index(stream: FileStream, warehouse: Warehouse) -> StreamingQuery:
    """Start the query that updates filing chunks and their embeddings."""
    return stream.start(
        stream.read(FILING_DOCUMENTS.ddl),
        lambda fetches: index_filings(fetches, warehouse),
    )


@job
def stream_filing_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Stream fetched filings into a table of embedded chunks. Text is not deduplicated across filing IDs."""
    warehouse = Warehouse(spark, output_dir)
    stream = open_file_stream(
        warehouse, "filing_index", data_dir, FILING_DOCUMENTS, landing_dir
    )
    start_filing_index(stream, warehouse).awaitTermination()
    return warehouse.read(CHUNKS_TABLE).select(
        "filing_id", "chunk_no", "fetched_at", "chunk_text", "embedding"
    )
