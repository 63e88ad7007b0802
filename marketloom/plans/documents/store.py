"""Build and sync the embeddings tables, which store one vector per chunk of each cleaned filing."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, size

from marketloom.functions.dates import utc_midnight
from marketloom.functions.text import terms
from marketloom.jobs import job
from marketloom.operators.changes import diff_snapshots
from marketloom.operators.chunking import chunk_texts
from marketloom.operators.embedding import Encoder, hashed_embedding, model_embedding
from marketloom.operators.joins import broadcast_if_small
from marketloom.operators.merge import union_all
from marketloom.plans.documents.encoders import fit_latent_model, make_latent_loader
from marketloom.plans.layers.filings import (
    clean_filings,
    filing_texts,
    read_clean_filings,
    without_copies,
)
from marketloom.sources.inputs import read_input
from marketloom.sources.schemas import DEFAULT_CUTOFF, FILING_DOCUMENTS
from marketloom.sources.scratch import materialize, materialize_with_metrics
from marketloom.sources.warehouse import Table, Warehouse

EMBEDDINGS_TABLE = "gold/document_embeddings"
VECTOR_STORE_TABLE = "gold/vector_store"
LATENT_MODEL_TABLE = "models/latent_semantic"
# Filing metadata stored with every chunk, used for change detection and access control.
CHUNK_LABELS = ("ticker", "form_type", "content_hash")


def embed_filings(filings: DataFrame) -> DataFrame:
    """Explode ``clean_text`` into one row per chunk, with its ``chunk_text``, ``term_count`` and ``embedding``."""
    chunks = chunk_texts(filings, "clean_text").drop("first_word", "word_count")
    return (
        chunks.withColumn("terms", terms("chunk_text"))
        .withColumns(
            {"term_count": size("terms"), "embedding": hashed_embedding("terms")}
        )
        .drop("terms")
    )


@job
def embed_chunks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    filings_table: str | None = None,
) -> DataFrame:
    """Write the embeddings table with each chunk's hashed term-frequency vector, text and source metadata."""
    filings = read_clean_filings(spark, data_dir, filings_table).drop(
        "word_count", "copy_count"
    )
    embeddings = Warehouse(spark, output_dir).write(
        EMBEDDINGS_TABLE, embed_filings(filings)
    )
    return embeddings.select("filing_id", "chunk_no", "term_count", "embedding")


def apply_chunk_updates(
    existing: DataFrame | None, updates: DataFrame, count: int, **audit_cols: Column
) -> DataFrame:
    """Merge ``count`` changed filings into the existing chunks, adding ``audit_cols`` to newly embedded chunks.

    Filings flagged ``same_text`` keep their vectors and only have their metadata updated. All others have their
    chunks rebuilt from ``clean_text``, so a shortened or empty filing leaves no stale chunks.
    """
    new_texts = updates.filter(~col("same_text") & (col("clean_text") != "")).drop(
        "same_text"
    )
    embedded = embed_filings(new_texts).withColumns(audit_cols)
    if existing is None:
        return embedded
    metadata = broadcast_if_small(updates.drop("clean_text"), count)
    vectors = existing.drop(*metadata.drop("filing_id").columns)
    reused = vectors.join(metadata.filter("same_text").drop("same_text"), "filing_id")
    return union_all(
        [embedded, reused, existing.join(metadata, "filing_id", "left_anti")]
    )


def sync_embeddings(store: Table, fetches: DataFrame) -> DataFrame:
    """Sync a store, bucketed by ``filing_id``, to contain exactly the chunks of the cleaned filings in ``fetches``.

    Changes are detected from IDs, metadata and content hashes. Only changed texts are embedded, and only
    affected buckets are rewritten.
    """
    run_number = lit(store.version + 1)
    if not store.exists:
        filings = clean_filings(fetches).select(
            "filing_id", *CHUNK_LABELS, "clean_text"
        )
        return store.stage(
            embed_filings(filings).withColumn("embedded_in_run", run_number)
        ).publish()
    source = without_copies(filing_texts(fetches).select("filing_id", *CHUNK_LABELS))
    existing = store.read().filter("chunk_no = 0")
    same_text = (
        col("new.content_hash").eqNullSafe(col("old.content_hash")).alias("same_text")
    )
    changes = diff_snapshots(existing, source, ["filing_id"], CHUNK_LABELS).select(
        "filing_id", "new.*", same_text
    )
    changes, metrics = materialize_with_metrics(
        changes, count=F.count("*"), buckets=collect_set(store.partition)
    )
    if not metrics["count"]:
        return store.read()

    changed_fetches = fetches.join(
        broadcast_if_small(changes, metrics["count"]), "filing_id", "left_semi"
    )
    texts = filing_texts(changed_fetches).select(
        "filing_id", "content_hash", "clean_text"
    )
    updates = materialize(changes.join(texts, ["filing_id", "content_hash"], "left"))
    chunks = apply_chunk_updates(
        store.read(metrics["buckets"]),
        updates,
        metrics["count"],
        embedded_in_run=run_number,
    )
    return store.stage(chunks, metrics["buckets"]).publish()


@job
def sync_vector_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Incrementally sync the vector store with the filings; ``embedded_in_run`` records which run embedded a chunk.

    If the store does not exist, it is first initialised from the fetches before ``cutoff``.
    """
    warehouse = Warehouse(spark, output_dir)
    fetches = read_input(spark, data_dir, FILING_DOCUMENTS)
    if not warehouse.table(VECTOR_STORE_TABLE).exists:
        initial_fetches = fetches.filter(col("fetched_at") < utc_midnight(cutoff))
        sync_embeddings(
            warehouse.table(VECTOR_STORE_TABLE, "filing_id"), initial_fetches
        )
    store = sync_embeddings(warehouse.table(VECTOR_STORE_TABLE, "filing_id"), fetches)
    return store.select(
        "filing_id", "chunk_no", "content_hash", "embedding", "embedded_in_run"
    )


@job
def embed_chunks_with_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_encoder: Callable[[], Encoder] | None = None,
    model_name: str | None = None,
    filings_table: str | None = None,
) -> DataFrame:
    """Embed every filing chunk with a semantic model, and write the vectors to that model's embeddings table.

    ``load_encoder`` is called once per task and returns a function that maps texts to vectors; see
    ``encoders.make_onnx_loader``. If omitted, a latent semantic model is fitted on the chunks and published as
    ``LATENT_MODEL_TABLE``, which ``encoders.make_latent_loader`` can load to embed new texts in the same space.
    """
    warehouse = Warehouse(spark, output_dir)
    model_name = model_name or ("custom" if load_encoder else "latent_semantic")
    filings = read_clean_filings(spark, data_dir, filings_table)
    chunks = chunk_texts(filings, "clean_text").select(
        "filing_id", "chunk_no", "ticker", "form_type", "chunk_text"
    )
    if load_encoder is None:
        model = warehouse.write(
            LATENT_MODEL_TABLE, fit_latent_model(chunks.select("chunk_text"))
        )
        load_encoder = make_latent_loader(model)
    embedding = model_embedding("chunk_text", load_encoder)
    embedded = chunks.withColumns(
        {"model_name": lit(model_name), "embedding": embedding}
    )
    return warehouse.write(f"{EMBEDDINGS_TABLE}_{model_name}", embedded)
