import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from marketloom.llm.imatch import (
    TIERS,
    build_lexicon,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, random_text
from tests.support import executed_plan


def test_signatures_match_iff_texts_have_same_terms_in_lexicon_subset(spark):
    rng = random.Random(1)
    texts = [random_text(rng, 150) for _ in range(80)]
    texts += [
        texts[0][:500] + texts[1][:200],
        " ".join(sorted(texts[0].upper().split())) + ", qqqtypo!",
    ]
    docs = documents(spark, texts)
    lexicon = build_lexicon(docs, min_idf=1.0, max_idf=4.0)

    terms = [set(re.findall(r"\w+", text.lower())) for text in texts]
    doc_freqs = Counter(term for doc_terms in terms for term in doc_terms)
    words = spark.createDataFrame(
        [(word,) for word in doc_freqs], "word string"
    ).withColumn("term", xxhash64("word"))
    membership = array(
        *[
            tier.holds(subset, col("term"))
            for tier in TIERS
            for subset in range(tier.count)
        ]
    )
    subsets = dict(words.join(lexicon, "term").select("word", membership).collect())
    assert set(subsets) == {
        word
        for word, count in doc_freqs.items()
        if 1 <= math.log(len(texts) / count) <= 4
    }

    fingerprinted = with_fingerprints(docs, lexicon)
    assert "Python" not in executed_plan(fingerprinted)
    rows = collect_by_id(fingerprinted)
    pairs = {
        (
            frozenset(
                term
                for term in terms[doc_id]
                if term in subsets and subsets[term][subset]
            ),
            signature,
        )
        for doc_id, row in rows.items()
        for subset, signature in enumerate(row["fingerprint"].split(":"))
    }
    assert len(pairs) == len(dict(pairs)) == len({signature for _, signature in pairs})
    assert dict(pairs)[frozenset()] == ""

    reference = lit(rows[0]["fingerprint"])
    similarities = dict(
        fingerprinted.select(
            "doc_id", fingerprint_similarity("fingerprint", reference)
        ).collect()
    )
    assert similarities[81] == similarities[0] == 1 > similarities[80] > 0.05
    assert sum(similarities[doc_id] for doc_id in range(2, 80)) / 78 < 0.02


def similarity_to_first(docs, lexicon):
    fingerprinted = with_fingerprints(docs, lexicon)
    reference = lit(collect_by_id(fingerprinted)[0]["fingerprint"])
    return [
        score
        for _, score in sorted(
            fingerprinted.select(
                "doc_id", fingerprint_similarity("fingerprint", reference)
            ).collect()
        )
    ]


@pytest.mark.parametrize("members", [40, 70, 110])
def test_near_duplicates_remain_similar_when_at_least_a_third_of_corpus(spark, members):
    rng = random.Random(3)
    original = random_text(rng, 200)
    # The serial numbers are synthetic test data.
    texts = [f"{original} no{serial}" for serial in range(members)]
    docs = documents(
        spark, texts + [random_text(rng, 200) for _ in range(120 - members)]
    )
    similarities = similarity_to_first(docs, build_lexicon(docs))
    assert min(similarities[:members]) > 0.5 and max(similarities[members:]) < 0.15


def test_lexicon_keeps_terms_shared_by_a_third_of_documents(spark):
    docs = documents(
        spark, [f"everywhere group{doc_id % 3} no{doc_id}" for doc_id in range(30)]
    )
    assert build_lexicon(docs).count() == 3 + 30


def test_exact_duplicates_do_not_change_lexicon(spark):
    rng = random.Random(4)
    texts = ["", *(random_text(rng, 50) for _ in range(30))]
    duplicated = texts + [texts[1]] * 200 + texts[2:9] * 6 + [None]
    expected, actual = (
        set(build_lexicon(documents(spark, corpus), max_idf=3.0).collect())
        for corpus in (texts, duplicated)
    )
    assert expected and expected == actual


def test_out_of_lexicon_texts_fall_back_to_their_own_terms(spark):
    rng = random.Random(5)
    original = random_text(rng, 200)
    # The typo is synthetic test data.
    texts = [
        original,
        original.upper(),
        f"{original} qqqtypo",
        f"{original} known",
        random_text(rng, 200),
    ]
    lexicon = build_lexicon(documents(spark, ["known", *"abcdefg"]))
    similarities = similarity_to_first(documents(spark, texts), lexicon)
    assert (
        similarities[1] == 1 > similarities[2] > 0.5
        and similarities[3] > 0.5
        and similarities[4] < 0.15
    )


def test_edge_case_rows_preserve_columns_and_texts_without_terms_match_only_themselves(
    spark,
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(random.Random(2), 30_000),
        "one",
        "one",
        "one",
    ]
    docs = documents(spark, texts, ids=[*range(10), 9, None], fingerprint=texts)
    fingerprinted = with_fingerprints(docs, build_lexicon(docs))
    assert fingerprinted.columns == [name for name in docs.columns if name != "text"]
    fingerprints = {
        doc_id: row["fingerprint"]
        for doc_id, row in collect_by_id(fingerprinted).items()
    }
    assert (
        fingerprints[0] == fingerprints[1]
        and fingerprints[3] == fingerprints[9] == fingerprints[None]
    )
    assert len(set(fingerprints.values())) == 8
    assert {
        row[0]
        for row in fingerprinted.select(
            fingerprint_similarity("fingerprint", "fingerprint")
        ).collect()
    } == {1}


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert not with_fingerprints(docs, build_lexicon(docs)).collect()
