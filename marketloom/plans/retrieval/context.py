"""Build the LLM context for each question from retrieved passages and company facts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketloom.functions.text import count_words, standard_ticker
from marketloom.jobs import job
from marketloom.plans.layers.bars import clean_bars
from marketloom.plans.layers.gold import company_profiles
from marketloom.plans.retrieval.trail import record_retrievals
from marketloom.plans.retrieval.vectors import (
    get_authorized_hits,
    read_questions_and_passages,
)
from marketloom.sources.inputs import read_current, read_input
from marketloom.sources.schemas import (
    ACCESS_GRANTS,
    COMPANY_OVERVIEW,
    INCOME_STATEMENTS,
    MARKET_DATA,
)
from marketloom.sources.scratch import materialize
from marketloom.sources.warehouse import Warehouse

MAX_CONTEXT_WORDS = 300
COMPANY_FACTS = ("company_name", "sector", "last_close", "total_revenue")


def truncate_to_word_budget(hits: DataFrame, max_words: int) -> DataFrame:
    """Keep each question's non-empty hits in rank order while the cumulative word count is within ``max_words``."""
    cumulative_words = F.sum("word_count").over(
        Window.partitionBy("question_id").orderBy("hit_rank")
    )
    return (
        hits.withColumn("word_count", count_words("passage_text"))
        .withColumn("words_so_far", cumulative_words.cast("int"))
        .filter((col("word_count") > 0) & (col("words_so_far") <= max_words))
    )


def serve_context(
    warehouse: Warehouse, data_dir: str, max_words: int, job_name: str
) -> DataFrame:
    """Return each question's context and log it to the warehouse's audit trail under ``job_name``."""
    spark = warehouse.spark
    questions, passages = read_questions_and_passages(spark, data_dir)
    grants = read_input(spark, data_dir, ACCESS_GRANTS)
    hits = get_authorized_hits(questions, passages, grants)
    context = materialize(
        truncate_to_word_budget(
            hits.join(passages.drop("embedding"), "passage_id"), max_words
        )
    )
    record_retrievals(warehouse, job_name, questions, grants, context)
    # Only cited companies need a profile, so filter the bars to their tickers before cleaning.
    cited_tickers = context.select(col("ticker").alias("cited"))
    all_bars = read_input(spark, data_dir, MARKET_DATA)
    bars = clean_bars(
        all_bars.join(
            cited_tickers, standard_ticker("ticker") == col("cited"), "left_semi"
        )
    )
    companies = read_current(spark, data_dir, COMPANY_OVERVIEW)
    profiles = company_profiles(
        companies, bars, read_input(spark, data_dir, INCOME_STATEMENTS)
    )
    return context.join(profiles, col("ticker") == col("symbol"), "left").select(
        *("question_id", "hit_rank", "passage_id", "filing_id", "ticker"),
        *("passage_text", "word_count", "words_so_far", *COMPANY_FACTS),
    )


@job
def retrieval_context(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_words: int = MAX_CONTEXT_WORDS,
) -> DataFrame:
    """Return whole authorized passages within a word budget per question, with their sources and company facts."""
    return serve_context(
        Warehouse(spark, output_dir), data_dir, max_words, "retrieval_context"
    )
