"""Encoders for ``embed_chunks_with_model``: a user-supplied ONNX model, or an LSA model fitted on the filings."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.operators.arrays import slice_batches, to_matrix, normalise_rows
from marketloom.operators.embedding import Encoder, hashed_term_counts


def make_onnx_loader(
    spark: SparkSession, model_path: str, tokenizer_path: str, max_tokens: int = 512
) -> Callable[[], Encoder]:
    """Ship a transformer in ONNX format and its ``tokenizer.json`` to the executors, and return its loader.

    A text's vector is the mean of the model's first output over its tokens. A text longer than
    ``max_tokens`` is fed in several pieces, so none of it is cut off.
    """
    for path in (model_path, tokenizer_path):
        spark.sparkContext.addFile(path)

    def load_encoder() -> Encoder:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(
            SparkFiles.get(tokenizer_path.rpartition("/")[2])
        )
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        model = onnxruntime.InferenceSession(
            SparkFiles.get(model_path.rpartition("/")[2]), options
        )
        return _mean_pooling_encoder(model, tokenizer, max_tokens)

    return load_encoder


def _mean_pooling_encoder(model, tokenizer, max_tokens: int) -> Encoder:
    """Return an encoder that mean-pools the token embeddings from an ONNX inference session."""
    tokenizer.no_padding()
    tokenizer.enable_truncation(max_tokens)

    def encode(texts: list[str]) -> np.ndarray:
        encodings = tokenizer.encode_batch(texts)
        segments = [
            (row, segment.ids)
            for row, enc in enumerate(encodings)
            for segment in (enc, *enc.overflowing)
        ]
        ids = np.zeros(
            (len(segments), max(1, *(len(tokens) for _, tokens in segments))),
            dtype=np.int64,
        )
        mask = np.zeros_like(ids)
        for i, (_, tokens) in enumerate(segments):
            ids[i, : len(tokens)] = tokens
            mask[i, : len(tokens)] = 1
        inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        hidden_states = model.run(
            None, {spec.name: inputs[spec.name] for spec in model.get_inputs()}
        )[0]
        embedding_sums = np.zeros((len(texts), hidden_states.shape[-1]))
        np.add.at(
            embedding_sums,
            [row for row, _ in segments],
            (hidden_states * mask[:, :, None]).sum(axis=1),
        )
        return normalise_rows(embedding_sums)

    return encode


def fit_latent_model(
    texts: DataFrame, dimensions: int = 64, num_buckets: int = 512
) -> DataFrame:
    """Fit a latent semantic analysis (LSA) model on a single-column DataFrame of texts; return a row per hash bucket.

    Texts are projected onto the principal components of their hashed term vectors, so texts on the same topic
    get similar embeddings even if they share few words. Each task accumulates the second moments of its texts,
    and only the aggregated matrix (about ``num_buckets`` squared entries) is collected to the driver.
    """

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((num_buckets + 1, num_buckets + 1))
        for batch in slice_batches(batches, 4096):
            features = np.c_[
                np.ones(batch.num_rows), _term_features(batch.column(0), num_buckets)
            ]
            moments += features.T @ features
        flat_indices = np.flatnonzero(np.tril(moments))
        yield pa.record_batch(
            {"cell": flat_indices, "total": moments.ravel()[flat_indices]}
        )

    partial_sums = texts.mapInArrow(sum_moments, "cell bigint, total double")
    totals = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    moments = np.zeros((num_buckets + 1, num_buckets + 1))
    moments.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    moments /= max(moments[0, 0], 1)
    mean = moments[1:, 0]
    components = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean)).eigenvectors[
        :, : -dimensions - 1 : -1
    ]
    # Eigenvector signs are arbitrary; normalise them so that fits on the same texts are reproducible.
    components *= np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(dimensions)]
    )
    model = pa.table(
        {"bucket": np.arange(num_buckets), "mean": mean, "directions": list(components)}
    )
    return texts.sparkSession.createDataFrame(model)


def make_latent_loader(model: DataFrame) -> Callable[[], Encoder]:
    """Return an encoder loader for a model produced by ``fit_latent_model``."""
    model_table = model.toArrow().sort_by("bucket")
    mean = model_table["mean"].to_numpy()
    components = to_matrix(model_table["directions"])
    return (
        lambda: lambda batch: (
            _term_features(pa.array(batch, pa.string()), len(mean)) - mean
        )
        @ components
    )


def _term_features(texts: pa.Array, num_buckets: int) -> np.ndarray:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{M}\p{N} ]+", " "
    )
    term_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalised))
    return normalise_rows(np.log1p(hashed_term_counts(term_lists, num_buckets)))
