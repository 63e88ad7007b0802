"""Toxicity scoring with a string-kernel SVM trained on labelled sentences."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    lower,
    regexp_replace,
    split,
    transform,
    xxhash64,
)

from marketloom.llm.corpus import configure_arrow_batch_size
from marketloom.llm.memo import WordCache, WordSpans, split_lists
from marketloom.llm.toxicity_model import ToxicityModel, fit_model
from marketloom.operators.keys import first_per_key
from marketloom.sources.scratch import materialize_with_metrics

DEFAULT_THRESHOLD = 0.3

_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+|\n"


def train_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    texts_per_class: int = 1500,
    num_landmarks: int = 512,
) -> ToxicityModel:
    """Train a ``ToxicityModel`` on document ``text``, using the ``toxic`` labels (1 or 0) in ``labels_df``.

    Up to ``texts_per_class`` whole texts per class are sampled by hash, and near-duplicates are removed. Null
    labels and labels with no matching document are ignored, and a document with conflicting labels counts as toxic.
    If either class has no texts, the model predicts a constant: the fraction of toxic labels, or 0 if there are none.
    """
    valid_labels_df = labels_df.filter("toxic IN (0, 1)").join(
        docs_df.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels_df, metrics = materialize_with_metrics(
        valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        toxic_share=avg("toxic"),
    )
    clean_df, toxic_df = (
        doc_labels_df.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(texts_per_class)
        for label in (0, 1)
    )
    texts_df = docs_df.select("doc_id", "text").join(
        broadcast(clean_df.union(toxic_df)), "doc_id"
    )
    sentences = transform(
        split(coalesce("text", lit("")), _SENTENCE_END_PATTERN), plain_letters
    )
    sample = first_per_key(texts_df, ["doc_id"], "text").select(
        "doc_id", "toxic", sentences.alias("sentences")
    )
    sample = sample.toArrow().sort_by("doc_id")
    split_texts = (sentences.as_py() for sentences in sample["sentences"])
    return fit_model(
        split_texts,
        sample["toxic"].to_numpy() == 1,
        metrics["toxic_share"] or 0.0,
        num_landmarks,
    )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and ``worst_word``, its highest-margin word.

    A null or wordless text scores like harmless text and has a null ``worst_word``. Identical texts get the same score,
    and ties go to the first word. Existing columns with these names are overwritten; all others are preserved.
    """
    prediction = _predict_toxicity(docs_df, model)
    return docs_df.withColumns(
        {"score": prediction["score"], "worst_word": prediction["worst_word"]}
    )


def drop_toxic(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs_df.filter(_predict_toxicity(docs_df, model)["score"] < threshold)


def plain_letters(text: Column) -> Column:
    """Lowercase the text, strip punctuation and rejoin spaced-out letters such as "b a d"."""
    unpunctuated = regexp_replace(lower(text), r"[^\p{L}\p{N}\p{Z}\s]+", "")
    return regexp_replace(unpunctuated, r" (?<!\S\S )(?=\S(?!\S))", "")


def _predict_toxicity(docs_df: DataFrame, model: ToxicityModel) -> Column:
    configure_arrow_batch_size(docs_df.sparkSession)
    cache = WordCache(docs_df.sparkSession, slot_bits=20)

    def compute_packed_margins(words: list[bytes]) -> list[bytes]:
        return model.word_margins(list(map(bytes.decode, words))).view("V4").tolist()

    @arrow_udf("struct<score: double, worst_word: string>")
    def predict_batch(texts: pa.Array) -> pa.Array:
        words = WordSpans(texts)
        margins_by_text = [
            packed.view(np.float32)
            for packed in split_lists(cache.map(words, compute_packed_margins))
        ]
        worst_indices = [
            offset + margins.argmax()
            for offset, margins in zip(words.first_of_text, margins_by_text)
            if len(margins)
        ]
        worst_word_iter = iter(words.spelt(np.array(worst_indices, np.int64)))
        worst_words = pa.array(
            [
                next(worst_word_iter) if len(margins) else None
                for margins in margins_by_text
            ],
            pa.string(),
        )
        return pa.StructArray.from_arrays(
            [model.probability(margins_by_text), worst_words], ["score", "worst_word"]
        )

    return predict_batch(plain_letters(col("text")))
