import numpy as np
import pytest
from pyspark.errors import PySparkException

from marketloom.operators.embedding import model_embedding
from marketloom.plans.documents import store
from marketloom.plans.documents.encoders import (
    fit_latent_model,
    make_latent_loader,
    make_onnx_loader,
)
from marketloom.sources.schemas import FILING_DOCUMENTS
from tests.support import (
    make_filing,
    make_df,
    many_buckets,
    read_rewritten_rows,
    collect_tuples,
    write_tables,
)


def test_sync_embeds_only_new_text_and_removes_stale_chunks(
    spark, warehouse, monkeypatch
):
    embed_calls = []
    original_embed = store.embed_filings
    monkeypatch.setattr(
        store,
        "embed_filings",
        lambda df: embed_calls.append(collect_tuples(df, "filing_id"))
        or original_embed(df),
    )

    def sync(bodies):
        filings_df = make_df(
            spark,
            FILING_DOCUMENTS,
            [make_filing(filing_id, body) for filing_id, body in bodies.items()],
        )
        synced_df = store.sync_embeddings(
            warehouse.table("store", "filing_id"), filings_df
        )
        return collect_tuples(synced_df, "filing_id", "chunk_no", "embedded_in_run")

    assert (
        len(sync({1: "same", 2: "long " * 400, 3: "goes blank", 4: "becomes a copy"}))
        == 6
    )
    updated_bodies = {1: "<p>same</p>", 2: "short", 3: " ", 4: "same", 5: "new"}
    assert (
        sync(updated_bodies)
        == sync(updated_bodies)
        == [(1, 0, 1), (2, 0, 2), (5, 0, 2)]
    )
    assert embed_calls[1:] == [[(2,), (5,)]]
    assert warehouse.table("store").version == 2


def test_sync_rewrites_only_changed_buckets_and_reuses_embeddings_on_metadata_change(
    spark, warehouse
):
    def sync(*rows):
        with many_buckets(spark):
            return store.sync_embeddings(
                warehouse.table("store", "filing_id"),
                make_df(spark, FILING_DOCUMENTS, rows),
            )

    before_df = sync(
        make_filing(1, "one"),
        make_filing(2, "two"),
        make_filing(3, "three", ticker="AAA"),
    )
    after_df = sync(
        make_filing(1, "one"),
        make_filing(2, "changed"),
        make_filing(3, "three", ticker="BBB"),
    )
    assert collect_tuples(
        read_rewritten_rows(before_df, after_df),
        "filing_id",
        "ticker",
        "embedded_in_run",
    ) == [(2, None, 2), (3, "BBB", 1)]
    assert after_df.count() == 3


def test_default_model_distinguishes_digits_and_accents_and_is_saved(
    spark, tmp_path, warehouse
):
    texts = [
        "revenue 2023 was 10",
        "revenue 2024 was 999",
        "revenue était 株式",
        "revenue ôtait 会社",
    ]
    data_dir = write_tables(
        tmp_path,
        filing_documents=[
            make_filing(filing_id, text) for filing_id, text in enumerate(texts)
        ],
    )
    embeddings_df = store.embed_chunks_with_model(spark, data_dir, warehouse.root.path)
    vectors = np.array(
        [
            vector
            for _, vector in collect_tuples(embeddings_df, "filing_id", "embedding")
        ]
    )
    assert np.triu(vectors @ vectors.T, 1).max() < 0.5
    saved_model_vectors = make_latent_loader(
        warehouse.read(store.LATENT_MODEL_TABLE)
    )()(texts)
    assert saved_model_vectors / np.linalg.norm(
        saved_model_vectors, axis=1, keepdims=True
    ) == pytest.approx(vectors, abs=1e-6)


def test_embeds_chunks_with_custom_model(spark, tmp_path, warehouse):
    def load_encoder():
        return lambda texts: np.array(
            [[text.count("a"), text.count("b")] for text in texts]
        )

    data_dir = write_tables(
        tmp_path,
        filing_documents=[make_filing(1, "<b>aaa</b> bbbb"), make_filing(2, "c")],
    )
    store.embed_chunks_with_model(
        spark, data_dir, warehouse.root.path, load_encoder, "letters"
    )
    embeddings_df = warehouse.read("gold/document_embeddings_letters")
    assert collect_tuples(embeddings_df, "filing_id", "embedding") == [
        (1, pytest.approx([0.6, 0.8])),
        (2, [0, 0]),
    ]


def test_non_finite_model_output_fails_job(spark):
    embedding_col = model_embedding(
        "text", lambda: lambda texts: np.full((len(texts), 2), np.nan)
    )
    with pytest.raises(PySparkException, match="one finite vector"):
        spark.createDataFrame([("a",)], "text string").select(embedding_col).collect()


def test_latent_model_embeds_co_occurring_words_similarly(spark):
    topics = [
        ["loan", "deposit", "mortgage", "credit"],
        ["oil", "drilling", "refinery", "barrel"],
    ]
    texts = [
        (" ".join(word for word in words if word != omitted),)
        for words in topics
        for omitted in words
    ]
    encode = make_latent_loader(
        fit_latent_model(spark.createDataFrame(texts, "text string"), dimensions=1)
    )()
    loan, credit, oil = encode(["loan", "credit", "oil"])
    assert loan @ credit > 0 > loan @ oil


def encode_protobuf(*fields):
    """Encode (field number, value) pairs as protobuf. Supports only small integers and short strings or messages."""
    message = b""
    for field_number, value in fields:
        if isinstance(value, int):
            message += bytes([field_number << 3, value])
        else:
            message += bytes([field_number << 3 | 2, len(value)]) + (
                value.encode() if isinstance(value, str) else value
            )
    return message


def one_hot_onnx_model():
    """Build an ONNX model that maps token IDs 0, 1 and 2 to the vectors (9, 9), (1, 0) and (0, 1)."""

    def encode_tensor_info(name, element_type):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    gather = encode_protobuf((1, "t"), (1, "input_ids"), (2, "out"), (4, "Gather"))
    lookup_table = encode_protobuf(
        (1, 3),
        (1, 2),
        (2, 1),
        (8, "t"),
        (9, np.array([9, 9, 1, 0, 0, 1], "<f4").tobytes()),
    )
    graph = encode_protobuf(
        (1, gather),
        (2, "g"),
        (5, lookup_table),
        (11, encode_tensor_info("input_ids", 7)),
        (12, encode_tensor_info("out", 1)),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def test_onnx_model_embeds_long_texts_without_truncation_and_ignores_padding(
    spark, tmp_path
):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"pad": 0, "a": 1, "b": 2}, "pad")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(one_hot_onnx_model())

    load_encoder = make_onnx_loader(
        spark,
        str(tmp_path / "model.onnx"),
        str(tmp_path / "tokenizer.json"),
        max_tokens=3,
    )
    texts_df = spark.createDataFrame(
        [("",), ("a a a b b b b",), ("b",)], "text string"
    ).coalesce(1)
    assert collect_tuples(texts_df, "text", model_embedding("text", load_encoder)) == [
        ("", [0, 0]),
        ("a a a b b b b", pytest.approx([0.6, 0.8])),
        ("b", [0, 1]),
    ]
