"""A second-stage reranker for question-passage pairs, trained on human relevance labels."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    asinh,
    coalesce,
    col,
    count_if,
    datediff,
    isnotnull,
    length,
    lit,
    log1p,
    struct,
)

from marketloom.functions.dates import utc_date, utc_midnight
from marketloom.functions.text import terms
from marketloom.functions.vectors import cosine
from marketloom.jobs import job
from marketloom.operators.ranking import SCORE_DECIMALS, order_by_score, top_per_group
from marketloom.plans.learning.saved import SavedModel, get_latest_model, save_model
from marketloom.plans.retrieval.evaluation import final_verdicts
from marketloom.plans.retrieval.trail import record_retrievals
from marketloom.plans.retrieval.vectors import (
    HITS_PER_QUESTION,
    get_authorized_hits,
    read_questions_and_passages,
)
from marketloom.sources.inputs import read_input
from marketloom.sources.schemas import (
    ACCESS_GRANTS,
    DEFAULT_CUTOFF,
    RELEVANCE_LABELS,
    SERVICE_EMBEDDING_DIM,
)
from marketloom.sources.scratch import materialize, materialize_with_metrics
from marketloom.sources.warehouse import Warehouse

MODEL_NAME = "passage_reranker"
# Logistic regression. With so few features, Newton's method needs far fewer passes than gradient descent.
MODEL_PARAMS = {
    "family": "binomial",
    "link": "logit",
    "regParam": 1e-4,
    "tol": 1e-2,
    "maxIter": 12,
}


def _feature_columns() -> dict[str, Column]:
    question = col("question")
    passage = col("passage")
    shared_terms = array_intersect(question["terms"], terms(passage["passage_text"]))
    age_in_years = datediff(utc_date(question["asked_at"]), passage["filed_date"]) / 365
    return {
        "cosine": col("cosine"),
        "has_cosine": isnotnull("cosine"),
        "shared_letters": log1p(length(array_join(shared_terms, ""))),
        "passage_length": log1p(length(passage["passage_text"])),
        "asked_company": question["ticker"] == passage["ticker"],
        "other_company": question["ticker"] != passage["ticker"],
        "asked_form": question["form_type"] == passage["form_type"],
        "other_form": question["form_type"] != passage["form_type"],
        "age": asinh(age_in_years),
        "has_age": passage["filed_date"].isNotNull(),
    }


def with_features(
    pairs: DataFrame, questions: DataFrame, passages: DataFrame
) -> DataFrame:
    """Add the ``features`` vector, dropping pairs with no matching question or passage. Null features default to 0."""
    question_structs = questions.select(
        "question_id",
        struct("*", terms("question_text").alias("terms")).alias("question"),
    )
    passage_structs = passages.select("passage_id", struct("*").alias("passage"))
    joined = pairs.join(passage_structs, "passage_id").join(
        question_structs, "question_id"
    )
    similarity = cosine(
        col("question.embedding"), col("passage.embedding"), SERVICE_EMBEDDING_DIM
    )
    values = [
        coalesce(feature.cast("double"), lit(0.0))
        for feature in _feature_columns().values()
    ]
    features = array_to_vector(array(*values))
    return joined.withColumn("cosine", similarity).select(
        *pairs.columns, features.alias("features")
    )


def score_pairs(features_df: DataFrame, saved_model: SavedModel) -> DataFrame:
    """Add the predicted probability of relevance as ``score``, or 0.5 if the model had no training data."""
    model = saved_model.load(GeneralizedLinearRegressionModel)
    if model is None:
        return features_df.withColumn("score", lit(0.5))
    # Round for reproducibility: the last digits of a fit depend on task completion order.
    return model.transform(features_df).withColumn(
        "score", F.round("score", SCORE_DECIMALS)
    )


@job
def learn_passage_reranker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on pairs labelled before ``cutoff``, save the model, and score the pairs labelled since.

    Features include cosine similarity, term overlap, matches on the question's filters and the filing's age.
    """
    pairs = final_verdicts(read_input(spark, data_dir, RELEVANCE_LABELS))
    is_training = col("judged_at") < utc_midnight(cutoff)
    examples, counts = materialize_with_metrics(
        with_features(pairs, *read_questions_and_passages(spark, data_dir)),
        training_pairs=count_if(is_training),
        pairs=count_if(~is_training),
        relevant_pairs=count_if(~is_training & (col("relevant") == 1)),
    )
    estimator = GeneralizedLinearRegression(
        labelCol="relevant", predictionCol="score", **MODEL_PARAMS
    )
    model = (
        estimator.fit(examples.filter(is_training))
        if counts["training_pairs"]
        else None
    )
    saved_model = save_model(Warehouse(spark, output_dir), MODEL_NAME, model)

    scored = score_pairs(examples.filter(~is_training), saved_model)
    has_both_classes = 0 < counts["relevant_pairs"] < counts["pairs"]
    evaluator = BinaryClassificationEvaluator(
        labelCol="relevant", rawPredictionCol="score"
    )
    saved_model.write_card(
        {
            **MODEL_PARAMS,
            "features": list(_feature_columns()),
            "cutoff": str(cutoff),
            "training_pairs": counts["training_pairs"],
        },
        {
            "pairs": counts["pairs"],
            "area_under_roc": evaluator.evaluate(scored) if has_both_classes else None,
        },
    )
    return scored.select("question_id", "passage_id", "relevant", "score")


@job
def reranked_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = HITS_PER_QUESTION,
    depth: int = 50,
) -> DataFrame:
    """Rerank the ``depth`` most similar authorised passages for each question and return the top ``k``.

    Uses the latest model in the warehouse, training one first if none exists.
    """
    warehouse = Warehouse(spark, output_dir)
    if not get_latest_model(warehouse, MODEL_NAME):
        learn_passage_reranker(spark, data_dir, warehouse.root.path)
    questions, passages = read_questions_and_passages(spark, data_dir)
    grants = read_input(spark, data_dir, ACCESS_GRANTS)
    hits = get_authorized_hits(questions, passages, grants, depth)
    candidates = hits.select(
        "question_id", "passage_id", col("hit_rank").alias("vector_rank")
    )
    scored = score_pairs(
        with_features(candidates, questions, passages),
        get_latest_model(warehouse, MODEL_NAME),
    )
    top_k = top_per_group(
        scored.drop("features"),
        ["question_id"],
        order_by_score("score", "vector_rank"),
        k,
        "hit_rank",
    )
    results = materialize(
        top_k.select("question_id", "passage_id", "hit_rank", "score", "vector_rank")
    )
    record_retrievals(
        warehouse,
        "reranked_search",
        questions,
        grants,
        results.join(passages, "passage_id"),
    )
    return results
