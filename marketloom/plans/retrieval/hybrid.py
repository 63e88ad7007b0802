"""Hybrid search using reciprocal rank fusion (RRF) of the vector and keyword rankings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number, zeroifnull

from marketloom.jobs import job
from marketloom.operators.ranking import order_by_score
from marketloom.plans.retrieval.keywords import get_keyword_hits
from marketloom.plans.retrieval.vectors import (
    HITS_PER_QUESTION,
    read_questions_and_passages,
    get_vector_hits,
)

# The standard RRF constant, which keeps the top ranks from dominating.
_RRF_RANK_OFFSET = 60


def get_hybrid_hits(
    questions: DataFrame, passages: DataFrame, depth: int = 50
) -> DataFrame:
    """Rank the union of each question's top ``depth`` vector and keyword hits by reciprocal rank fusion.

    Only ranks are combined, because cosine similarities and BM25 scores are on different scales.
    """
    keys = ["question_id", "passage_id"]
    vector_hits = get_vector_hits(questions, passages, depth).select(
        *keys, col("hit_rank").alias("vector_rank")
    )
    keyword_hits = get_keyword_hits(questions, passages, depth).select(
        *keys, col("hit_rank").alias("keyword_rank")
    )
    vector_rrf, keyword_rrf = (
        zeroifnull(1 / (_RRF_RANK_OFFSET + col(c)))
        for c in ("vector_rank", "keyword_rank")
    )
    rank_window = Window.partitionBy("question_id").orderBy(
        *order_by_score("score", "passage_id")
    )
    return (
        vector_hits.join(keyword_hits, keys, "full")
        .withColumn("score", vector_rrf + keyword_rrf)
        .select(
            *keys,
            row_number().over(rank_window).alias("hit_rank"),
            "score",
            "vector_rank",
            "keyword_rank"
        )
    )


@job
def hybrid_search(
    spark: SparkSession, data_dir: str, k: int = HITS_PER_QUESTION
) -> DataFrame:
    """Retrieve the top passages per question by fused vector and keyword rank; hits from either method qualify."""
    return get_hybrid_hits(*read_questions_and_passages(spark, data_dir)).filter(
        col("hit_rank") <= k
    )
