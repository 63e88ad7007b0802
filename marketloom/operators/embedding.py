"""L2-normalised text embeddings from feature hashing or an encoder model."""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from marketloom.operators.arrays import (
    count_matrix,
    list_parent_indices,
    to_float_lists,
    normalise_rows,
)

HASHED_DIMENSIONS = 256

Encoder = Callable[[list[str]], np.ndarray]
"""A model that maps texts to an embedding matrix with one row per text."""


def hashed_term_counts(term_lists: pa.Array, dimensions: int) -> np.ndarray:
    """Hash terms into ``dimensions`` buckets with MD5, and return the bucket counts for each term list."""
    encoded = pc.list_flatten(term_lists).dictionary_encode()
    # Hash each distinct term once per batch; a column expression would hash every occurrence.
    hashes = [
        hashlib.md5(term.encode(), usedforsecurity=False)
        for term in encoded.dictionary.to_pylist()
    ]
    buckets = np.array(
        [int(digest.hexdigest()[:8], 16) % dimensions for digest in hashes],
        dtype=np.int64,
    )
    token_buckets = buckets[encoded.indices.to_numpy()]
    return count_matrix(
        list_parent_indices(term_lists), token_buckets, (len(term_lists), dimensions)
    )


def hashed_embedding(
    terms: Column | str, dimensions: int = HASHED_DIMENSIONS
) -> Column:
    """Return a text's L2-normalised hashed term frequencies, or a zero vector if it has no terms.

    These vectors are lexical rather than semantic, but they need no model and never depend on other texts.
    """

    @arrow_udf("array<float>")
    def embed(term_lists: pa.Array) -> pa.Array:
        return to_float_lists(
            normalise_rows(hashed_term_counts(term_lists, dimensions))
        )

    return embed(terms)


def model_embedding(
    text: Column | str, load_encoder: Callable[[], Encoder], batch_size: int = 64
) -> Column:
    """Return a text's L2-normalised model embedding. Each task loads the model once and runs inference in batches."""

    @arrow_udf("array<float>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_encoder()
        for batch in batches:
            texts = batch.fill_null("").to_pylist()
            encoded_batches = [
                encode(texts[start : start + batch_size])
                for start in range(0, len(texts), batch_size)
            ]
            vectors = np.concatenate(encoded_batches, dtype=np.float64)
            if (
                vectors.ndim != 2
                or len(vectors) != len(texts)
                or not np.isfinite(vectors).all()
            ):
                raise ValueError(
                    "The encoder must return one finite vector for each text"
                )
            yield to_float_lists(normalise_rows(vectors))

    return embed(text)
