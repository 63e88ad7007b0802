"""Exact vector search by cosine similarity, with or without role-based access control."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, isnotnull

from marketloom.functions.vectors import is_valid_vector
from marketloom.jobs import job
from marketloom.operators.arrays import (
    count_items,
    lookup_indices,
    to_matrix,
    normalise_rows,
)
from marketloom.operators.joins import join_skewed
from marketloom.operators.matching import RankingSpec, ScoreTile, find_top_matches
from marketloom.operators.policies import active_grants
from marketloom.plans.retrieval.trail import record_retrievals
from marketloom.sources.inputs import read_input
from marketloom.sources.schemas import (
    ACCESS_GRANTS,
    ANALYST_QUESTIONS,
    PASSAGE_VECTORS,
    SERVICE_EMBEDDING_DIM,
)
from marketloom.sources.scratch import materialize, materialize_lookup
from marketloom.sources.warehouse import Warehouse

HITS_PER_QUESTION = 10
_FILTER_COLUMNS = ("ticker", "form_type")


def with_usable_embedding(rows: DataFrame) -> DataFrame:
    """Filter questions or passages to those with a valid embedding."""
    return rows.filter(is_valid_vector(col("embedding"), SERVICE_EMBEDDING_DIM))


def read_questions_and_passages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the analyst questions and passage vectors input tables."""
    return read_input(spark, data_dir, ANALYST_QUESTIONS), read_input(
        spark, data_dir, PASSAGE_VECTORS
    )


def cosine_scorer(
    questions: pa.Table,
) -> Callable[[pa.RecordBatch], Iterator[ScoreTile]]:
    """Build a scorer that computes the cosine similarity of every question-passage pair."""
    question_ids = questions["question_id"].to_numpy()
    query_vectors = normalise_rows(to_matrix(questions["embedding"]))

    def score_batch(passages: pa.RecordBatch) -> Iterator[ScoreTile]:
        similarities = (
            query_vectors @ normalise_rows(to_matrix(passages["embedding"])).T
        )
        yield ScoreTile(question_ids, np.arange(len(passages)), similarities)

    return score_batch


def get_vector_hits(
    questions: DataFrame, passages: DataFrame, k: int = HITS_PER_QUESTION
) -> DataFrame:
    """Return the ``k`` most similar passages for each question with a valid embedding."""
    questions = with_usable_embedding(questions).select("question_id", "embedding")
    passages = with_usable_embedding(passages).select("passage_id", "embedding")
    return find_top_matches(questions, passages, cosine_scorer, k)


@job
def vector_search(
    spark: SparkSession, data_dir: str, k: int = HITS_PER_QUESTION
) -> DataFrame:
    """Retrieve each question's top passages by exact cosine similarity, ignoring its filters and role."""
    return get_vector_hits(*read_questions_and_passages(spark, data_dir), k)


def _make_authorized_scorer(
    questions: pa.Table,
) -> Callable[[pa.RecordBatch], Iterator[ScoreTile]]:
    base_scorer = cosine_scorer(questions)
    filter_values = {
        column: questions[column].unique() for column in ("role_name", *_FILTER_COLUMNS)
    }
    filter_indices = {
        column: lookup_indices(questions[column], values)
        for column, values in filter_values.items()
    }

    def score_batch(passages: pa.RecordBatch) -> Iterator[ScoreTile]:
        is_eligible = (
            count_items(passages["roles"], filter_values["role_name"]) > 0
        ).T[filter_indices["role_name"]]
        for column in _FILTER_COLUMNS:
            indices = filter_indices[column][:, None]
            is_eligible &= (indices < 0) | (
                indices == lookup_indices(passages[column], filter_values[column])
            )
        for tile in base_scorer(passages):
            yield tile._replace(scores=np.where(is_eligible, tile.scores, -np.inf))

    return score_batch


def find_authorized_matches(
    questions: DataFrame,
    passages: DataFrame,
    grants: DataFrame,
    k: int,
    ranking: RankingSpec = RankingSpec(),
) -> DataFrame:
    """Return each question's ``k`` most similar passages that satisfy its filters and its role's grants.

    All embeddings must be valid. Filters and grants apply before top-k selection, so unauthorized passages never
    displace authorized ones.
    """
    queries = questions.filter(isnotnull("role_name")).select(
        "question_id", "embedding", "role_name", *_FILTER_COLUMNS
    )
    candidates = with_authorized_roles(
        passages.select(*ranking.key, "embedding", *_FILTER_COLUMNS), queries, grants
    )
    return materialize_lookup(
        find_top_matches(queries, candidates, _make_authorized_scorer, k, ranking)
    )


def with_authorized_roles(
    passages: DataFrame, questions: DataFrame, grants: DataFrame
) -> DataFrame:
    """Keep passages readable by at least one role in ``questions`` and list those roles in a ``roles`` column.

    Passages are shuffled only if there are too many granted tickers to broadcast; skewed tickers are then split.
    """
    roles_by_ticker = (
        active_grants(grants.filter(isnotnull("ticker")))
        .join(questions.select("role_name").distinct(), "role_name")
        .groupBy("ticker")
        .agg(collect_set("role_name").alias("roles"))
    )
    return join_skewed(passages, materialize_lookup(roles_by_ticker), ["ticker"])


def get_authorized_hits(
    questions: DataFrame,
    passages: DataFrame,
    grants: DataFrame,
    k: int = HITS_PER_QUESTION,
) -> DataFrame:
    """Run ``find_authorized_matches`` on questions and passages with a valid vector from the embedding service."""
    return find_authorized_matches(
        with_usable_embedding(questions), with_usable_embedding(passages), grants, k
    )


@job
def governed_vector_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = HITS_PER_QUESTION,
) -> DataFrame:
    """Retrieve passages that satisfy each question's filters and role grants, and log them to the audit trail."""
    questions, passages = read_questions_and_passages(spark, data_dir)
    grants = read_input(spark, data_dir, ACCESS_GRANTS)
    results = materialize(
        get_authorized_hits(questions, passages, grants, k)
        .join(passages, "passage_id")
        .join(questions.select("question_id", "role_name"), "question_id")
        .select(
            "question_id",
            "passage_id",
            "hit_rank",
            "score",
            "role_name",
            "filing_id",
            "ticker",
        )
    )
    record_retrievals(
        Warehouse(spark, output_dir),
        "governed_vector_search",
        questions,
        grants,
        results,
    )
    return results
