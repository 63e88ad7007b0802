import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from marketloom.llm import jaccard
from marketloom.llm.jaccard import (
    _OverlapCounter,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    reference_components,
    documents,
    random_text,
)


def brute_force_clusters(texts, width, threshold):
    split_texts = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        (
            {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1))}
            if w
            else set()
        )
        for w in split_texts
    ]
    links = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left & right
        and Fraction(len(left & right), len(left | right)) >= Fraction(str(threshold))
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), *cluster)
        for doc_id, cluster in reference_components(range(len(texts)), links).items()
    }


def found(df):
    return {
        doc_id: (row["n_shingles"], row["n_links"], row["component_id"])
        for doc_id, row in collect_by_id(df).items()
    }


def generate_near_duplicates(rng):
    """Generate chains of edited texts of varying lengths, a cluster with a third of the rows, and texts sharing a passage."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "one two", "Two one", "É", "é"]
    for length, n_variants in [
        (4, 8),
        (9, 10),
        (12, 12),
        (22, 20),
        (40, 20),
        (70, 130),
        (200, 25),
        (6000, 5),
    ]:
        variants = [random_text(rng, length).split()]
        for _ in range(n_variants):
            words = list(rng.choice(variants))
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[position : position + rng.randint(0, 1 + length // 40)] = random_text(
                rng, rng.randint(0, 2)
            ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    passage = random_text(rng, 60)
    texts += [f"{passage} {random_text(rng, rng.randint(0, 25))}" for _ in range(100)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, threshold, block_sets",
    [(3, 0.9, 768), (5, 0.8, 24), (1, 0.5, 60), (2, 1.0, 768)],
)
def test_links_and_clusters_match_brute_force(spark, width, threshold, block_sets):
    texts = generate_near_duplicates(random.Random(width))
    clusters = cluster_by_jaccard(
        documents(spark, texts), width, threshold, block_sets, counter_bits=14
    )
    assert found(clusters) == brute_force_clusters(texts, width, threshold)


def test_threshold_is_inclusive_and_duplicate_or_null_ids_are_ignored(spark):
    ten_words, nine_words, eight_words = (
        " ".join("abcdefghij"[:size]) for size in (10, 9, 8)
    )
    docs = documents(
        spark,
        [ten_words, nine_words, nine_words, eight_words, ten_words],
        ids=[5, 7, 7, -1, None],
    )
    assert found(cluster_by_jaccard(docs, 1, 0.9)) == {
        5: (10, 1, 5),
        7: (9, 1, 5),
        -1: (8, 0, -1),
    }


def test_deduplication_keeps_lowest_id_per_cluster_and_preserves_empty_texts_and_columns(
    spark,
):
    text = random_text(random.Random(1), 80)
    docs = documents(
        spark,
        [f"{text} end", text, text, None, None, "other", text],
        ids=[3, 2, 4, 5, 6, 7, None],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert set(collect_by_id(deduplicated)) == {2, 5, 6, 7, None}


def test_texts_differing_only_by_serial_number_collapse_to_few_candidate_sets(
    spark, monkeypatch
):
    candidate_counts = []
    map_tiles = jaccard.map_tiles
    monkeypatch.setattr(
        jaccard,
        "map_tiles",
        lambda *args: candidate_counts.append(args[0].count()) or map_tiles(*args),
    )
    prefix = random_text(random.Random(1), 40)
    suffix = random_text(random.Random(2), 40)
    texts = [f"{prefix} no{serial} {suffix}" for serial in range(3000)]
    # This text narrowly meets the similarity threshold, and only with the text that shares its serial number.
    texts.append(f"{texts[7]} {random_text(random.Random(3), 19)}")
    expected = {doc_id: (77, 2999, 0) for doc_id in range(3000)} | {
        7: (77, 3000, 0),
        3000: (96, 1, 0),
    }
    assert found(cluster_by_jaccard(documents(spark, texts))) == expected
    assert candidate_counts[0] < 10


def test_empty_input_returns_no_rows(spark):
    assert found(cluster_by_jaccard(documents(spark, []))) == {}


def test_near_duplicate_overlaps_are_derived_from_nearest_neighbour():
    shingle_sets = [np.arange(100), np.arange(2, 103), np.arange(90, 150)]
    overlaps = _OverlapCounter(shingle_sets)
    assert overlaps.of(0).tolist() == [100, 98, 10]
    assert overlaps.nearest.tolist() == [0, 0, -1]
    assert overlaps.of(1).tolist() == [98, 101, 13]
