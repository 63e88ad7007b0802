"""Evaluate the search methods against human relevance labels."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    element_at,
    explode,
    least,
    lit,
    log2,
    when,
)

from marketloom.jobs import job
from marketloom.operators.keys import first_per_key
from marketloom.plans.retrieval.hybrid import get_hybrid_hits
from marketloom.plans.retrieval.vectors import read_questions_and_passages
from marketloom.sources.inputs import read_input
from marketloom.sources.schemas import RELEVANCE_LABELS

_PAIR_KEY = ["question_id", "passage_id"]
_EVAL_DEPTH = 10
# Maps each search method to its rank column in the hybrid results.
_METHOD_RANKS = {
    "vector": "vector_rank",
    "keyword": "keyword_rank",
    "hybrid": "hit_rank",
}


def final_verdicts(labels: DataFrame) -> DataFrame:
    """Return the latest binary label per question-passage pair, breaking ties in favour of relevant."""
    return first_per_key(
        labels.filter("relevant IN (0, 1)"),
        _PAIR_KEY,
        desc("judged_at"),
        desc("relevant"),
    )


@job
def retrieval_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, reciprocal rank and NDCG over the top 10 hits, per search method and question.

    Only questions with a relevant passage are scored, and unlabelled hits count as not relevant.
    """
    questions, passages = read_questions_and_passages(spark, data_dir)
    labels = final_verdicts(read_input(spark, data_dir, RELEVANCE_LABELS))
    ranks = get_hybrid_hits(questions, passages).withColumnsRenamed(
        {rank: name for name, rank in _METHOD_RANKS.items()}
    )
    hits = ranks.unpivot(
        _PAIR_KEY, list(_METHOD_RANKS), "search_method", "rank"
    ).filter(col("rank") <= _EVAL_DEPTH)

    relevant_rank = when(col("relevant") == 1, col("rank"))
    hit_metrics = (
        hits.join(labels, _PAIR_KEY)
        .groupBy("search_method", "question_id")
        .agg(
            count("*").alias("judged_hits"),
            count(relevant_rank).alias("relevant_hits"),
            F.max(1 / relevant_rank).alias("reciprocal_rank"),
            F.sum(1 / log2(relevant_rank + 1)).alias("gain"),
        )
    )
    relevant_counts = (
        labels.groupBy("question_id")
        .agg(count_if(col("relevant") == 1).alias("relevant_count"))
        .filter("relevant_count > 0")
        .join(questions.select("question_id"), "question_id")
        .withColumn("search_method", explode(lit(list(_METHOD_RANKS))))
    )
    ideal_dcgs = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, _EVAL_DEPTH + 1)))
    )
    ideal_dcg = element_at(
        ideal_dcgs, least("relevant_count", lit(_EVAL_DEPTH)).cast("int")
    )
    return (
        relevant_counts.join(hit_metrics, ["search_method", "question_id"], "left")
        .fillna(0)
        .select(
            *(
                "search_method",
                "question_id",
                "relevant_count",
                "judged_hits",
                "relevant_hits",
            ),
            (col("relevant_hits") / _EVAL_DEPTH).alias("precision_at_10"),
            (col("relevant_hits") / col("relevant_count")).alias("recall_at_10"),
            "reciprocal_rank",
            (col("gain") / ideal_dcg).alias("ndcg_at_10"),
        )
    )
