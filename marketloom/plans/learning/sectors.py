"""Classify companies into sectors from their descriptions."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    explode_outer,
    lit,
    log,
    try_parse_json,
    when,
    zeroifnull,
)

from marketloom.functions.coerce import null_if_missing_label
from marketloom.functions.dates import utc_midnight
from marketloom.functions.payloads import get_string_field
from marketloom.functions.text import terms
from marketloom.jobs import job
from marketloom.operators.joins import broadcast_if_small, join_skewed
from marketloom.operators.ranking import order_by_score
from marketloom.plans.learning.saved import save_model
from marketloom.sources.inputs import read_current
from marketloom.sources.schemas import COMPANY_OVERVIEW
from marketloom.sources.scratch import materialize, materialize_with_metrics
from marketloom.sources.warehouse import Warehouse

MODEL_NAME = "sector_classifier"
TRAIN = "TRAIN"
HELD_OUT = "HELD_OUT"
UNLABELLED = "UNLABELLED"
MODEL_PARAMS = {"min_terms": 50, "smoothing": 1.0}
# More distinct labels than this suggests that the column holds something other than sectors.
_MAX_SECTORS = 500


@dataclass(frozen=True)
class SectorModel:
    """A naive Bayes model. ``terms`` is an unbounded vocabulary: one row per term, with its ``counts`` per sector."""

    sectors: list[str]
    log_priors: list[float]
    log_totals: list[float]
    terms: DataFrame


def select_discriminative_terms(
    examples: DataFrame, sector_sizes: dict[str, int]
) -> DataFrame:
    """Build the vocabulary by chi-squared feature selection, keeping terms overrepresented in some sectors.

    Most terms are unrelated to the sector, and naive Bayes would accumulate their noise. A term is kept if its
    statistic is over three standard deviations above the mean expected by chance, or ranks in the top ``min_terms``.
    """
    total = sum(sector_sizes.values())
    dof = len(sector_sizes) - 1
    counts = [count_if(col("known_sector") == sector) for sector in sector_sizes]
    weighted_squares = array(
        *[
            count**2 * (total / size)
            for count, size in zip(counts, sector_sizes.values())
        ]
    )
    chi_squared = aggregate(
        weighted_squares, lit(0.0), lambda acc, square: acc + square
    ) / F.count("*") - F.count("*")
    occurrences = examples.select("known_sector", explode("terms").alias("term"))
    term_stats = occurrences.groupBy("term").agg(
        array(*counts).alias("counts"), chi_squared.alias("statistic")
    )
    is_significant = col("statistic") > dof + 3 * math.sqrt(2 * dof)
    top_terms = term_stats.orderBy(*order_by_score("statistic", "term")).limit(
        MODEL_PARAMS["min_terms"]
    )
    return (
        term_stats.filter(is_significant)
        .union(top_terms.filter(~is_significant))
        .drop("statistic")
    )


def fit_classifier(examples: DataFrame) -> SectorModel | None:
    """Fit naive Bayes to predict ``known_sector`` from distinct ``terms``. Return None if there are no examples."""
    sector_sizes = dict(
        sorted(examples.groupBy("known_sector").count().take(_MAX_SECTORS + 1))
    )
    if len(sector_sizes) > _MAX_SECTORS:
        raise ValueError(
            f"The companies have more than {_MAX_SECTORS} different sectors"
        )
    if not sector_sizes:
        return None
    totals = array(
        *[zeroifnull(F.sum(col("counts")[index])) for index in range(len(sector_sizes))]
    )
    vocabulary, metrics = materialize_with_metrics(
        select_discriminative_terms(examples, sector_sizes),
        size=F.count("*"),
        totals=totals,
    )
    return SectorModel(
        list(sector_sizes),
        [math.log(size + MODEL_PARAMS["smoothing"]) for size in sector_sizes.values()],
        [
            math.log(total + MODEL_PARAMS["smoothing"] * max(metrics["size"], 1))
            for total in metrics["totals"]
        ],
        broadcast_if_small(vocabulary, metrics["size"]),
    )


def predict_sectors(model: SectorModel | None, companies: DataFrame) -> DataFrame:
    """Replace ``terms`` with ``predicted_sector`` and ``confidence``. Both are null if there is no model."""
    group_cols = companies.drop("terms").columns
    if model is None:
        return companies.selectExpr(
            *group_cols,
            "string(NULL) AS predicted_sector",
            "double(NULL) AS confidence",
        )
    occurrences = join_skewed(
        companies.select(*group_cols, explode_outer("terms").alias("term")),
        model.terms,
        ["term"],
        "left",
    )
    # Decimal sums are order-independent, so identical descriptions get identical scores.
    log_likelihoods = [
        F.sum(
            (log(col("counts")[index] + MODEL_PARAMS["smoothing"]) - log_total).cast(
                "decimal(12, 9)"
            )
        ).cast("double")
        for index, log_total in enumerate(model.log_totals)
    ]
    scores = array(
        *[
            zeroifnull(log_lik) + log_prior
            for log_lik, log_prior in zip(log_likelihoods, model.log_priors)
        ]
    )
    max_score = array_max("scores")
    normalizer = aggregate(
        "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
    )
    sector = lit(model.sectors)[array_position("scores", max_score).cast("int") - 1]
    scored = occurrences.groupBy(*group_cols).agg(scores.alias("scores"))
    return scored.select(
        *group_cols,
        sector.alias("predicted_sector"),
        (1 / normalizer).alias("confidence"),
    )


@job
def classify_company_sector(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 11, 28),
) -> DataFrame:
    """Train a classifier on descriptions and predict a sector for every company, including unlabelled ones.

    Labelled companies loaded on or after ``cutoff`` are held out to measure accuracy.
    """
    sector = null_if_missing_label(col("sector"))
    split = when(sector.isNull(), UNLABELLED).when(
        col("loaded_at") < utc_midnight(cutoff), TRAIN
    )
    description = coalesce(get_string_field(col("payload"), "Description"), lit(""))
    tokenized = (
        read_current(spark, data_dir, COMPANY_OVERVIEW)
        .withColumn("payload", try_parse_json("raw_payload"))
        .select(
            "symbol",
            sector.alias("known_sector"),
            split.otherwise(HELD_OUT).alias("split_name"),
            array_distinct(terms(description)).alias("terms"),
        )
    )
    companies = materialize(tokenized)
    model = fit_classifier(companies.filter(col("split_name") == TRAIN))
    predictions = predict_sectors(model, companies)
    saved_model = save_model(Warehouse(spark, output_dir), MODEL_NAME)
    settings = {**MODEL_PARAMS, "cutoff": str(cutoff)}
    if model:
        model.terms.write.parquet(saved_model.files.path)
        settings |= {
            "sectors": model.sectors,
            "log_priors": model.log_priors,
            "log_totals": model.log_totals,
        }
    is_correct = col("predicted_sector") == col("known_sector")
    held_out = predictions.filter(col("split_name") == HELD_OUT)
    metrics = held_out.agg(
        F.count("*").alias("rows"), avg(is_correct.cast("int")).alias("accuracy")
    )
    saved_model.write_card(settings, metrics.first().asDict())
    return predictions
