"""Corpus preprocessing pipeline: toxicity filtering, near-duplicate removal, source mixing and tokenization.

Each stage's output is materialized as Parquet in the shared directory and read back as the next stage's input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from marketloom.llm.bpe import encode_and_decode, read_ranks
from marketloom.llm.corpus import DOCUMENTS, resolve_tokenizer_path
from marketloom.llm.jaccard import drop_near_duplicates
from marketloom.llm.mixing import apply_mix, plan_mix, assign_cyclic_weights
from marketloom.llm.queries import BYTE_VOCABULARY, SOURCE_WEIGHTS, read_training_labels
from marketloom.llm.toxicity import drop_toxic, train_toxicity_model
from marketloom.sources.inputs import read_input
from marketloom.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Keep null and empty texts."""
    model = train_toxicity_model(
        read_input(spark, sf_dir, DOCUMENTS), read_training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (0.8 Jaccard threshold on five-word shingles).

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the source weights, treating null as its own source."""
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids (empty for null text) and flag whether they decode to the original text."""
    ranks = read_ranks(resolve_tokenizer_path(BYTE_VOCABULARY))
    token_count = size("ids").cast("bigint").alias("n_tokens")
    round_trip = (col("decoded") == coalesce("text", lit("")).cast("binary")).alias(
        "round_trip"
    )
    return encode_and_decode(docs, ranks).select(
        "doc_id", "lang", "source", "ids", token_count, round_trip
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result."""
    docs = read_input(spark, sf_dir, DOCUMENTS, spread=True)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
