"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from marketloom.llm.queries import toxicity_scores
from marketloom.llm.string_kernel import (
    DECAY,
    SUBSEQUENCE_LENGTHS,
    MAX_SKIPPED,
    kernel_matrix,
)
from marketloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from marketloom.llm.toxicity_model import fit_model
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, random_text


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    insults = ["idiot", "stupid", "pathetic", "worthless"]
    endings = [
        rng.choices(insults if doc_id % 5 == 0 else ["so"], k=2) + ["so"] * 6
        for doc_id in range(400)
    ]
    texts = [
        " ".join(f"{random_text(rng, 6)} {ending}." for ending in doc_endings)
        for doc_endings in endings
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(401)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity_model(
        documents(spark, [*texts, None]), make_labels_df(spark, labels)
    )


def test_kernel_matches_brute_force_common_subsequence_count():
    def extract_features(word):
        padded, weights = f"^{word}$", Counter()
        for indices in (
            indices
            for length in SUBSEQUENCE_LENGTHS
            for indices in combinations(range(len(padded)), length)
        ):
            if (skipped := indices[-1] - indices[0] + 1 - len(indices)) <= MAX_SKIPPED:
                weights["".join(padded[i] for i in indices)] += DECAY**skipped
        return {
            key: value / np.linalg.norm(list(weights.values()))
            for key, value in weights.items()
        }

    words = ["a", "idiot", "idiiot", "banana", "été🙂"]
    expected = [
        [
            sum(
                v * extract_features(b).get(k, 0)
                for k, v in extract_features(a).items()
            )
            for b in words
        ]
        for a in words
    ]
    assert kernel_matrix(words, words) == pytest.approx(np.array(expected), abs=1e-6)


def test_precision_and_recall_are_high_on_held_out_documents(spark, large_dir):
    rows = collect_by_id(toxicity_scores(spark, large_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows.values()
    )
    labels = pq.read_table(f"{large_dir}/labels.parquet").to_pylist()
    confusion_matrix = Counter(
        (x["toxic"], rows[x["doc_id"]]["predicted"])
        for x in labels
        if rows[x["doc_id"]]["held_out"]
    )
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_model_does_not_overfit_to_benign_words_in_large_near_duplicate_clusters():
    rng = random.Random(4)

    def make_sentences(*insults):
        return [f"{random_text(rng, 9)} {ending}" for ending in (*insults, *["so"] * 8)]

    toxic = [
        make_sentences(*rng.sample(["idiot", "stupid", "moron", "scum"], 2))
        for _ in range(600)
    ]
    toxic += [
        [*original, random_text(rng, 3)] for original in toxic[:20] for _ in range(30)
    ]
    model = fit_model(
        [*toxic, *(make_sentences() for _ in toxic)],
        np.repeat([True, False], len(toxic)),
        0.1,
        512,
    )
    unseen = [make_sentences("moron", "scum") for _ in range(50)] + [
        make_sentences() for _ in range(200)
    ]
    scores = model.probability(
        [model.word_margins(" ".join(sentences).split()) for sentences in unseen]
    )
    assert scores[:50].min() > 0.9 and scores[50:].max() < 0.1


def test_detects_obfuscated_insults_anywhere_in_text(spark, model):
    obfuscated_words = [
        "I.D.I.O.T",
        "s t u p i d",
        "stuupid",
        "pathexetic",
        "worthlss",
        "wor-th-less",
        "idiiot",
    ]
    texts = [
        f"{random_text(random.Random(2), 30)} {word} and {word} again"
        for word in obfuscated_words
    ]
    texts.append(f"{random_text(random.Random(3), 30_000)} stupid idiot")
    rows = score_toxicity(documents(spark, texts), model).collect()
    assert [row.text[-30:] for row in rows if row.score < 0.3] == []
    assert [row.worst_word for row in rows[:3]] == ["idiot", "stupid", "stuupid"]


def test_edge_case_and_duplicate_rows_are_non_toxic_and_preserve_columns(spark, model):
    docs = documents(
        spark, EDGE_CASE_TEXTS * 2, ids=[None] * 16, score=EDGE_CASE_TEXTS * 2
    )
    assert drop_toxic(docs, model).collect() == docs.collect()
    rows = score_toxicity(docs, model).collect()
    assert (
        rows[:8] == rows[8:]
        and rows[0].score == rows[1].score
        and rows[0].worst_word is None
    )
    assert not score_toxicity(documents(spark, []), model).collect()


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(0, 0), (1, 0)], 0), ([(0, 1)], 1)]
)
def test_score_falls_back_to_toxic_base_rate_when_a_class_is_missing(
    spark, labels, score
):
    docs = documents(spark, ["some words", "other words"])
    rows = score_toxicity(
        docs, train_toxicity_model(docs, make_labels_df(spark, labels))
    ).collect()
    assert [row.score for row in rows] == pytest.approx([score, score], abs=1e-6)
