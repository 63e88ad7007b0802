"""BM25 keyword search, which matches exact names and terms that embeddings can miss."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    log,
    posexplode,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from marketloom.functions.text import terms
from marketloom.jobs import job
from marketloom.operators.arrays import count_items, list_lengths, list_parent_indices
from marketloom.operators.matching import ScoreTile, find_top_matches
from marketloom.plans.retrieval.vectors import (
    HITS_PER_QUESTION,
    read_questions_and_passages,
)
from marketloom.sources.scratch import materialize_with_metrics, materialize_lookup

# Standard BM25 parameters: term frequency saturation (k1) and length normalisation (b).
BM25_K1 = 1.2
BM25_B = 0.75
_MAX_MATRIX_CELLS = 4_000_000


def get_keyword_hits(
    questions: DataFrame, passages: DataFrame, k: int = HITS_PER_QUESTION
) -> DataFrame:
    """Return each question's top ``k`` passages by BM25, among those with at least one matching term.

    The first pass computes document frequencies, and the second scores the passages without shuffling them.
    Joining on terms instead would approach a cross join for common terms such as "the".
    """
    corpus = passages.select("passage_id", terms("passage_text").alias("terms"))
    postings = corpus.select(
        size("terms").alias("length"), posexplode(array_distinct("terms"))
    )
    query_terms = questions.select(
        "question_id", explode(array_distinct(terms("question_text"))).alias("term")
    )
    # Non-query terms are aggregated under a null key, so only query terms are shuffled.
    postings = postings.join(
        materialize_lookup(query_terms.select("term").distinct()),
        col("col") == col("term"),
        "left",
    )
    # Use only the first term's row so that each passage counts once in the corpus statistics.
    doc_length = when(col("pos") == 0, col("length"))
    doc_frequencies, corpus_stats = materialize_with_metrics(
        postings.groupBy("term").agg(
            count("*").alias("holders"),
            count(doc_length).alias("opens"),
            F.sum(doc_length).alias("length"),
        ),
        passages=zeroifnull(F.sum("opens")),
        mean_length=try_divide(F.sum("length"), F.sum("opens")),
    )
    idf = log(
        1 + (corpus_stats["passages"] - col("holders") + 0.5) / (col("holders") + 0.5)
    )
    queries = (
        query_terms.join(doc_frequencies, "term")
        .groupBy("question_id")
        .agg(collect_list(struct("term", idf.alias("weight"))).alias("terms"))
    )
    return find_top_matches(
        queries,
        corpus,
        partial(_make_bm25_scorer, mean_length=corpus_stats["mean_length"]),
        k,
    )


def _make_bm25_scorer(
    questions: pa.Table, mean_length: float
) -> Callable[[pa.RecordBatch], Iterator[ScoreTile]]:
    question_ids = questions["question_id"].to_numpy()
    query_terms = pc.list_flatten(questions["terms"]).combine_chunks()
    vocabulary = query_terms.field("term").unique().sort()
    weights = np.zeros((questions.num_rows, len(vocabulary)))
    term_indices = pc.index_in(query_terms.field("term"), vocabulary).to_numpy()
    weights[list_parent_indices(questions["terms"]), term_indices] = query_terms.field(
        "weight"
    ).to_numpy()

    def score_batch(batch: pa.RecordBatch) -> Iterator[ScoreTile]:
        slice_size = max(1, _MAX_MATRIX_CELLS // len(vocabulary))
        for start in range(0, batch.num_rows, slice_size):
            passages = batch.slice(start, slice_size)
            term_freqs = count_items(passages["terms"], vocabulary)
            length_ratio = list_lengths(passages["terms"])[:, None] / mean_length
            length_norm = BM25_K1 * (1 - BM25_B + BM25_B * length_ratio)
            scores = (
                weights @ (term_freqs * (BM25_K1 + 1) / (term_freqs + length_norm)).T
            )
            yield ScoreTile(
                question_ids,
                start + np.arange(len(passages)),
                np.where(scores > 0, scores, -np.inf),
            )

    return score_batch


@job
def keyword_search(
    spark: SparkSession, data_dir: str, k: int = HITS_PER_QUESTION
) -> DataFrame:
    """Retrieve each question's top passages by keyword relevance, ignoring its filters and role."""
    return get_keyword_hits(*read_questions_and_passages(spark, data_dir), k)
