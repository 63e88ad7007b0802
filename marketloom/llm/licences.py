"""Licence notice detection with a trained paragraph classifier, using only built-in Spark functions.

A multinomial logistic regression over word unigrams and bigrams assigns each paragraph a licence family or the
class ``UNKNOWN``. Its probabilities are calibrated on held-out examples. A predicted family is confirmed if the
paragraph also contains most of the n-grams of one of that family's notices.
"""

import math
import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    exists,
    exp,
    explode,
    get,
    isnotnull,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    replace,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from marketloom.llm.licence_notices import HARD_NEGATIVES, NOTICES, NOTICE_PREFIXES
from marketloom.operators.joins import broadcast_if_small
from marketloom.sources.scratch import materialize

UNKNOWN = "Unknown"

# Split on blank lines and on line breaks after sentence-ending punctuation; other breaks are just line wrapping.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|\h*\r?\n)\s*"
# N-grams made up entirely of stop words are excluded, which leaves most paragraphs with no features.
_STOP_WORDS = "a an and any are as at be by for from in is it no not of on or that the this to was with".split()
_VARIANTS_PER_SENTENCE = 24
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_OFFSETS = (-1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated classifier: ``weights`` has a row per n-gram with one weight per class, ``UNKNOWN`` first."""

    classes: list[str]
    intercepts: list[float]
    weights: DataFrame
    templates: DataFrame


def train_licence_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    background_docs: int = 200,
    seed: int = 0,
) -> LicenceModel:
    """Train the licence classifier on augmented ``notices``, with negative examples for the unknown class.

    The negatives are hard negative sentences, notice fragments, and paragraphs from at most ``background_docs``
    documents, excluding paragraphs that quote a notice. A quarter of all examples is held out for calibration.
    """
    spark = docs.sparkSession
    classes = [UNKNOWN, *notices]
    notice_df = _build_ngram_df(
        spark,
        [
            (label, text)
            for label, name in enumerate(notices, 1)
            for text in notices[name]
        ],
    )
    templates = notice_df.groupBy("label").agg(
        collect_list(struct("grams", "text")).alias("templates")
    )

    # Sample the ids first to keep the document texts out of the sort.
    sample = (
        docs.select("doc_id")
        .orderBy(xxhash64(lit(seed), "doc_id"))
        .limit(background_docs)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
    )
    paragraphs = (
        _extract_paragraph_ngrams(texts)
        .groupBy("doc_id", "paragraph")
        .agg(collect_set("gram").alias("grams"))
    )
    notice_ngrams = lit([row["grams"] for row in notice_df.collect()])
    background = paragraphs.filter(
        ~exists(notice_ngrams, lambda x: _template_containment(x, col("grams")) >= 0.5)
    )
    synthetic_df = _build_ngram_df(
        spark, list(_generate_training_sentences(notices, random.Random(seed)))
    )
    labelled_df = synthetic_df.drop("text").unionByName(
        background.withColumn("label", lit(0))
    )
    examples = materialize(
        labelled_df.repartition(1).sortWithinPartitions("label", "doc_id", "paragraph")
    )

    vectorizer = CountVectorizer(
        inputCol="grams", outputCol="features", binary=True
    ).fit(synthetic_df)
    examples = vectorizer.transform(examples)
    is_holdout = pmod(xxhash64("doc_id", "paragraph"), 4) == 0
    model = LogisticRegression(
        family="multinomial", regParam=3e-4, standardization=False, maxIter=40
    ).fit(examples.filter(~is_holdout))
    temperature, unknown_offset = _calibrate(
        model.transform(examples.filter(is_holdout))
    )
    intercepts = model.interceptVector.toArray() / temperature
    intercepts[0] += unknown_offset
    weights = {
        "gram": vectorizer.vocabulary,
        "weights": (model.coefficientMatrix.toArray().T / temperature).tolist(),
    }
    return LicenceModel(
        classes,
        intercepts.tolist(),
        broadcast_if_small(
            spark.createDataFrame(pa.table(weights)), len(vectorizer.vocabulary)
        ),
        broadcast_if_small(templates, len(notices)),
    )


def classify_paragraphs(
    docs: DataFrame, model: LicenceModel, min_match: float = 0.6
) -> DataFrame:
    """Return the paragraphs of ``text``, indexed from 0, whose predicted class is a licence ``family``.

    Each row includes the family's ``probability``, the closest ``template``, ``match`` (the fraction of that
    template's n-grams found in the paragraph) and ``confirmed`` (whether ``match`` is at least ``min_match``).
    """
    features = (
        _extract_paragraph_ngrams(docs)
        .join(model.weights.select("gram"), "gram", "left_semi")
        .repartition("doc_id", "paragraph")
        .distinct()
        .join(model.weights, "gram")
    )
    logits = [
        F.sum(col("weights")[label]) + intercept
        for label, intercept in enumerate(model.intercepts)
    ]
    scored = (
        features.groupBy("doc_id", "paragraph")
        .agg(array(*logits).alias("logits"), collect_list("gram").alias("grams"))
        .withColumn(
            "label", array_position("logits", array_max("logits")).cast("int") - 1
        )
    )

    def score_template(template: Column) -> Column:
        match = _template_containment(template["grams"], col("grams"))
        return struct(match.alias("match"), template["text"].alias("template"))

    return (
        scored.join(model.templates, "label")
        .withColumn("closest", array_max(transform("templates", score_template)))
        .select(
            "doc_id",
            "paragraph",
            lit(model.classes)[col("label")].alias("family"),
            F.round(exp(_log_softmax(col("logits"), col("label"))), 6).alias(
                "probability"
            ),
            "closest.*",
            (col("closest.match") >= min_match).alias("confirmed"),
        )
    )


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_match: float = 0.6
) -> DataFrame:
    """Return one row per ``doc_id`` with its confirmed ``families``, most probable ``licence`` and all ``findings``.

    Findings come from ``classify_paragraphs``. A document with no confirmed finding, e.g. with null or empty text,
    gets the licence ``UNKNOWN``. Ties are broken by the earliest paragraph. Rows with the same ``doc_id``
    (including null) count as one document. Other columns are ignored. Empty input returns no rows.
    """
    paragraphs = classify_paragraphs(docs, model, min_match)
    confirmed = when(
        col("confirmed"),
        struct((-col("probability")).alias("doubt"), "paragraph", "family"),
    )
    finding = when(isnotnull("family"), struct(*paragraphs.drop("doc_id").columns))
    return (
        docs.select("doc_id")
        .unionByName(paragraphs, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            coalesce(F.min(confirmed)["family"], lit(UNKNOWN)).alias("licence"),
            sort_array(collect_set(confirmed["family"])).alias("families"),
            sort_array(collect_list(finding)).alias("findings"),
        )
    )


def _extract_paragraph_ngrams(docs: DataFrame) -> DataFrame:
    """Return one row per unigram and bigram in each paragraph, excluding those made up entirely of stop words."""
    paragraphs = docs.select(
        "doc_id",
        posexplode(split("text", _PARAGRAPH_BREAK_PATTERN)).alias("paragraph", "text"),
    )
    normalised_text = replace(lower("text"), lit("licenc"), lit("licens"))
    words = paragraphs.withColumn(
        "words", array_remove(split(normalised_text, r"[^\p{L}\p{N}]+"), "")
    )
    word = col("word")
    next_word = get("words", col("place") + 1)
    is_content_word = ~word.isin(_STOP_WORDS)
    bigram = when(
        is_content_word | ~next_word.isin(_STOP_WORDS),
        concat(word, lit(" "), next_word),
    )
    return (
        words.select(
            "doc_id",
            "paragraph",
            "words",
            posexplode_outer("words").alias("place", "word"),
        )
        .select(
            "doc_id",
            "paragraph",
            stack(lit(2), when(is_content_word, word), bigram).alias("gram"),
        )
        .filter("gram IS NOT NULL")
    )


def _build_ngram_df(spark: SparkSession, sentences: list[tuple[int, str]]) -> DataFrame:
    labels, texts = zip(*sentences)
    docs = spark.createDataFrame(
        pa.table({"doc_id": range(len(texts)), "label": labels, "text": texts})
    ).coalesce(1)
    ngrams = (
        _extract_paragraph_ngrams(docs)
        .groupBy("doc_id", "paragraph")
        .agg(collect_set("gram").alias("grams"))
    )
    return materialize(ngrams.join(broadcast(docs), "doc_id"))


def _generate_training_sentences(
    notices: Mapping[str, Sequence[str]], rng: random.Random
) -> Iterator[tuple[int, str]]:
    """Yield labelled sentences augmented by prefix swaps and word dropout, plus short fragments as negatives."""
    sentences = [
        (label, text)
        for label, texts in enumerate([HARD_NEGATIVES, *notices.values()])
        for text in texts
    ]
    for label, text in sentences * _VARIANTS_PER_SENTENCE:
        words = re.sub(
            f"^({'|'.join(NOTICE_PREFIXES)})", rng.choice(NOTICE_PREFIXES), text
        ).split()
        dropped_indices = rng.sample(range(len(words)), rng.randint(0, len(words) // 8))
        yield label, " ".join(
            word for i, word in enumerate(words) if i not in dropped_indices
        )
        start = rng.randrange(len(words))
        yield 0, " ".join(words[start : start + min(math.ceil(len(words) / 4), 2)])


def _template_containment(template: Column, ngrams: Column) -> Column:
    return size(array_intersect(template, ngrams)) / size(template)


def _log_softmax(logits: Column, label: Column) -> Column:
    max_logit = array_max(logits)
    return (
        logits[label]
        - max_logit
        - log(aggregate(logits, lit(0.0), lambda acc, x: acc + exp(x - max_logit)))
    )


def _calibrate(predictions: DataFrame) -> tuple[float, float]:
    """Grid-search the temperature and unknown-class offset that maximise the log-likelihood of the true labels."""
    grid = (
        predictions.select(
            col("label").cast("int"), vector_to_array("rawPrediction").alias("logits")
        )
        .withColumn("temperature", explode(lit(list(_TEMPERATURES))))
        .withColumn("offset", explode(lit(list(_UNKNOWN_OFFSETS))))
    )
    adjusted = transform(
        "logits",
        lambda logit, label: logit / col("temperature")
        + when(label == 0, col("offset")).otherwise(0),
    )
    scores = grid.groupBy("temperature", "offset").agg(
        avg(_log_softmax(adjusted, col("label"))).alias("fit")
    )
    return scores.orderBy(desc("fit"), "temperature", "offset").first()[:2]
