"""Queries that apply the operators to the corpus tables in a directory, returning one result row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from marketloom.llm.bpe import encode_and_decode, read_ranks
from marketloom.llm.corpus import DOCUMENTS, EMBEDDINGS, LABELS, resolve_tokenizer_path
from marketloom.llm.embedding_dedup import cluster_embeddings
from marketloom.llm.jaccard import cluster_by_jaccard
from marketloom.llm.licences import scan_licences, train_licence_model
from marketloom.llm.mixing import plan_mix, assign_cyclic_weights
from marketloom.llm.records import read_token_records, write_token_records
from marketloom.llm.toxicity import (
    DEFAULT_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)
from marketloom.sources.inputs import read_input
from marketloom.sources.scratch import new_scratch_dir

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (5, 2, 1)


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of the documents outside the holdout set."""
    return read_input(spark, data_dir, LABELS).filter(~is_held_out())


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licence notices in every document."""
    docs = read_input(spark, data_dir, DOCUMENTS, spread=True)
    return scan_licences(docs, train_licence_model(docs))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return cluster_by_jaccard(
        read_input(spark, data_dir, DOCUMENTS), width=3, threshold=0.9
    )


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with the same label and a cosine similarity of at least 0.93, keeping one per cluster."""
    return cluster_embeddings(read_input(spark, data_dir, EMBEDDINGS), threshold=0.93)


def token_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids as a binary record, read it back, and report its token offset and checksum."""
    records_dir = output_dir or new_scratch_dir(spark, "records").path
    docs = read_input(spark, data_dir, DOCUMENTS)
    vocab_path = resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    index = write_token_records(
        docs, records_dir, vocab_path, END_OF_DOCUMENT, by_word=True
    )
    records = read_token_records(index, records_dir)
    return records.select(
        "doc_id", "start", size("ids").cast("bigint").alias("n_tokens"), "ids_crc32"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by ``SOURCE_WEIGHTS``, with the corpus word count as the budget and at most three epochs."""
    docs = read_input(spark, data_dir, DOCUMENTS, spread=True)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels outside the holdout set, and score every document."""
    docs = read_input(spark, data_dir, DOCUMENTS, spread=True)
    scored = score_toxicity(
        docs, train_toxicity_model(docs, read_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "worst_word",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count and the hashes of its ids and decoded bytes."""
    ranks = read_ranks(resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    docs = read_input(spark, data_dir, DOCUMENTS, spread=True)
    return encode_and_decode(docs, ranks).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
