"""Search the library's own vector stores of filing chunks."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, size

from marketloom.functions.text import terms
from marketloom.functions.vectors import is_valid_vector
from marketloom.jobs import job
from marketloom.operators.embedding import hashed_embedding
from marketloom.operators.matching import RankingSpec
from marketloom.plans.documents.store import EMBEDDINGS_TABLE, embed_chunks
from marketloom.plans.retrieval.context import retrieval_context
from marketloom.plans.retrieval.trail import RETRIEVAL_AUDIT_TABLE, record_retrievals
from marketloom.plans.retrieval.vectors import (
    HITS_PER_QUESTION,
    governed_vector_search,
    find_authorized_matches,
)
from marketloom.sources.inputs import read_input
from marketloom.sources.schemas import ACCESS_GRANTS, ANALYST_QUESTIONS
from marketloom.sources.scratch import materialize, materialize_with_metrics
from marketloom.sources.warehouse import Warehouse

# Vectors are stored as float32, so scores equal to six decimal places are treated as ties.
_CHUNK_RANKING = RankingSpec(key=("filing_id", "chunk_no"), decimals=6)


def embed_by_terms(text: Column) -> Column:
    """Embed text with the encoder used by ``embed_chunks``, ``sync_vector_store`` and ``stream_filing_index``."""
    return hashed_embedding(terms(text))


def search_store(
    warehouse: Warehouse,
    store: str,
    questions: DataFrame,
    grants: DataFrame,
    k: int = HITS_PER_QUESTION,
    embed: Callable[[Column], Column] = embed_by_terms,
) -> DataFrame:
    """Return the top ``k`` authorized chunks per question from a published store and log them to the audit trail.

    ``embed`` must be the encoder that built the store; a dimension mismatch raises ``ValueError``.
    Only chunks that score above 0 are returned, so a question without text or terms has no hits.
    """
    chunks = warehouse.read(store)
    queries = questions.filter(isnotnull("question_text")).withColumn(
        "embedding", embed(col("question_text"))
    )
    queries, metrics = materialize_with_metrics(
        queries, length=F.max(size("embedding"))
    )
    dim_row = chunks.select(size("embedding")).first()
    dim = dim_row[0] if dim_row else metrics["length"] or 0
    if metrics["length"] not in (None, dim):
        raise ValueError(
            f"The encoder gives vectors of {metrics['length']} values, but {store} holds {dim}"
        )

    is_valid = is_valid_vector(col("embedding"), dim)
    hits = find_authorized_matches(
        queries.filter(is_valid), chunks.filter(is_valid), grants, k, _CHUNK_RANKING
    )
    matched_chunks = hits.filter("score > 0").join(chunks, list(_CHUNK_RANKING.key))
    results = materialize(matched_chunks.select(*hits.columns, "ticker", "chunk_text"))
    record_retrievals(warehouse, "search_filing_store", questions, grants, results)
    return results


@job
def search_filing_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = HITS_PER_QUESTION,
    store: str | None = None,
) -> DataFrame:
    """Clean, chunk and embed the filings, then retrieve each question's authorized chunks from the resulting store.

    If ``store`` names a warehouse table such as ``gold/vector_store``, skip the build and search that table.
    """
    warehouse = Warehouse(spark, output_dir)
    if store is None:
        embed_chunks(spark, data_dir, warehouse.root.path)
    questions, grants = (
        read_input(spark, data_dir, table)
        for table in (ANALYST_QUESTIONS, ACCESS_GRANTS)
    )
    return search_store(warehouse, store or EMBEDDINGS_TABLE, questions, grants, k)


@job
def retrieval_audit_trail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the access-controlled passage, context and chunk retrieval jobs and return their shared audit trail."""
    warehouse = Warehouse(spark, output_dir)
    for retrieval_job in (
        governed_vector_search,
        retrieval_context,
        search_filing_store,
    ):
        retrieval_job(spark, data_dir, warehouse.root.path)
    return warehouse.read(RETRIEVAL_AUDIT_TABLE)
