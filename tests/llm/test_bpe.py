import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from marketloom.llm.bpe import (
    SPLIT_PATTERN,
    TreeEncoder,
    decode_bytes,
    encode_bytes,
    read_ranks,
)
from marketloom.llm.memo import BoundedCache, WordCache, WordSpans, pack_ids
from marketloom.llm.queries import BYTE_VOCABULARY, byte_bpe_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    vocabulary,
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary(BYTE_VOCABULARY))


def make_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_edge_case_long_and_duplicate_texts_match_tiktoken_and_round_trip(spark, ranks):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        random_text(random.Random(1), 40_000),
        random_text(random.Random(2), 4000).replace(" ", ""),
    ]
    docs = documents(spark, texts, ids=[None] * len(texts), decoded=texts)
    rows = decode_bytes(encode_bytes(docs, ranks), ranks).toArrow().to_pylist()
    assert [row["ids"] for row in rows] == [
        make_tiktoken_encoder(ranks)(text or "") for text in texts
    ]
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]
    assert rows[0]["a.b"] == "a.b"


def test_sample_corpus_digests_match_tiktoken(spark, sample_dir, ranks):
    rows = collect_by_id(byte_bpe_round_trip(spark, sample_dir))
    encode = make_tiktoken_encoder(ranks)
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = encode(doc["text"] or "")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"] or "")
        ]
        assert list(rows.pop(doc["doc_id"]).values()) == [
            doc["doc_id"],
            len(ids),
            *digests,
        ]
    assert not rows


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=6),
    st.integers(0, 40),
)
def test_join_matches_full_encoding_for_any_split_and_ranks(
    merged_tokens, text, split_index
):
    tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in merged_tokens
    ]
    encoder = TreeEncoder({token: rank for rank, token in enumerate(tokens)})
    joined = encoder.join(
        encoder.encode(text[:split_index].encode()),
        encoder.encode(text[split_index:].encode()),
    )
    assert [encoder.ranks[token] for token in joined] == make_tiktoken_encoder(
        encoder.ranks, ".+"
    )(text)


def test_null_and_unknown_ids_decode_to_null(spark, ranks):
    ids = pa.array(
        [None, [None], [-1], [10**6], [], [ranks[b"a"]]], pa.list_(pa.int32())
    )
    decoded = decode_bytes(
        spark.createDataFrame(pa.table({"ids": ids})), ranks
    ).toArrow()["decoded"]
    assert decoded.to_pylist() == [None, None, None, None, b"", b"a"]


def test_empty_input_returns_no_rows(spark, ranks):
    assert not decode_bytes(encode_bytes(documents(spark, []), ranks), ranks).collect()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text(" \n\t\x0b\x1c\x00\x85\xa0\u1680\u2003\u2028\u205f\u3000's1é©—"))
)
def test_pretokenizing_words_with_spaces_matches_full_text(texts):
    spans = WordSpans(pa.array(texts, pa.string()), with_spaces=True)
    word_splits = [
        regex.findall(SPLIT_PATTERN, word.decode())
        for word in spans.spelt(np.arange(len(spans.starts)))
    ]
    assert sum(word_splits, []) == sum(
        (regex.findall(SPLIT_PATTERN, text) for text in texts), []
    )


def test_caches_stay_correct_and_bounded_under_eviction(spark):
    rng = random.Random(1)
    bounded_cache = BoundedCache(str.upper, limit=10)
    word_cache = WordCache(spark, slot_bits=6)
    for _ in range(30):
        texts = [
            random_text(rng, 8),
            None,
            f"{'x' * 23} {'x' * 24}{rng.random()} ka\x00 ka",
            "",
        ]
        actual = word_cache.map(
            WordSpans(pa.array(texts)),
            lambda words: [pack_ids(list(word)) for word in words],
        )
        assert actual.to_pylist() == [
            list((text or "").replace(" ", "").encode()) for text in texts
        ]
        assert [bounded_cache[word] for word in texts[0].split()] == texts[
            0
        ].upper().split()
    assert len(bounded_cache) <= 10 and len(word_cache.shared.value["values"]) < 3000
