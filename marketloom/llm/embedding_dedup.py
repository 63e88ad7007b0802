"""Near-duplicate detection for embeddings, using multi-index Hamming search on binary codes and exact reranking.

The hash tables store only ids and codes. The original vectors are joined back only for rows with a Hamming
neighbour in a bucket. Each pair is processed in the first table where it collides, so it is counted once.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    forall,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
    xxhash64,
)

from marketloom.llm.binary_codes import BinaryCoder, fit_coder, fold_to_width
from marketloom.llm.clusters import (
    EDGE_SUMMARY_SCHEMA,
    group_exact_duplicates,
    label_clusters,
    map_tiles,
    build_pair_mask,
    summarise_edges,
)
from marketloom.operators.arrays import list_lengths, to_lists, to_matrix
from marketloom.operators.keys import first_per_key
from marketloom.sources.scratch import materialize

_BUCKET_KEY = ("label", "dimensions", "table", "key")
# Target bucket size for the largest label, used to choose the number of key bits.
_VECTORS_PER_BUCKET = 128


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    fit_rows: int = 4096,
    block_vectors: int = 768,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows within each ``label`` by linking embeddings with a cosine similarity of at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links`` (number of directly linked vectors), ``component_id`` (smallest
    ``vec_id`` in the connected component) and ``kept`` (whether the row has that id). Similarity is computed in
    double precision, and pairs below the threshold are never linked. ``recall`` is the fraction of pairs found at
    exactly the threshold; it is higher for more similar pairs. The coder is trained on at most ``fit_rows``
    vectors, but all vectors are indexed. Large buckets are searched exhaustively, in tiles of ``block_vectors``.

    A vector has no links if its label is null, or if it is null, empty, all zeros or contains a null or non-finite
    value. Otherwise, identical vectors are always linked; vectors of different dimensions never are. Rows with a
    null ``vec_id`` are dropped and duplicate ids count once. Other columns are ignored. Empty input returns no rows.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("The threshold and the recall must lie between 0 and 1")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    hashes = [
        xxhash64(lit(salt), "label", "embedding").alias(f"half_{salt}")
        for salt in (1, 2)
    ]
    digest = when(is_valid, struct(*hashes))
    rows = vectors.select(
        col("vec_id").cast("bigint").alias("id"),
        digest.alias("digest"),
        "label",
        "embedding",
    )
    members = group_exact_duplicates(rows.select("id", "digest"))
    leader_rows = rows.join(members.filter("id = leader"), ["id", "digest"])
    leaders = materialize(
        first_per_key(leader_rows, ["id", "digest"], "copies").drop("digest", "leader")
    )

    coder = _train_coder(leaders, threshold, recall, fit_rows, seed)
    candidates = materialize(
        _retrieve_candidates(_build_hash_entries(leaders, coder), coder, block_vectors)
    )
    summaries = map_tiles(
        candidates.join(leaders, "id").withColumn("dimensions", size("embedding")),
        _BUCKET_KEY,
        lit(1),
        block_vectors,
        lambda tile: _rerank(tile, coder, threshold),
        EDGE_SUMMARY_SCHEMA,
    )
    return label_clusters(members, summaries).select(
        col("id").alias("vec_id"),
        "n_links",
        "component_id",
        (col("id") == col("component_id")).alias("kept"),
    )


def _train_coder(
    leaders: DataFrame, threshold: float, recall: float, fit_rows: int, seed: int
) -> BinaryCoder:
    sample = (
        leaders.orderBy(xxhash64(lit(seed), "id"))
        .limit(fit_rows)
        .select("embedding")
        .toArrow()["embedding"]
    )
    max_label_count = (
        leaders.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    )
    key_bits = max(math.ceil(math.log2(max_label_count / _VECTORS_PER_BUCKET)), 2)
    matrix = (
        fold_to_width(sample, int(np.median(list_lengths(sample))))
        if len(sample)
        else np.ones((1, 1))
    )
    return fit_coder(matrix, threshold, key_bits, recall, seed)


def _build_hash_entries(leaders: DataFrame, coder: BinaryCoder) -> DataFrame:
    """Return one row per vector and hash table, with the vector's bucket key and full binary code."""

    @arrow_udf("struct<code: array<tinyint>, keys: array<bigint>>")
    def encode(vectors: pa.Array) -> pa.Array:
        bits = coder.bits(fold_to_width(vectors, len(coder.centre)))
        matrices = (np.packbits(bits, axis=1).view(np.int8), coder.table_keys(bits))
        lists = [
            to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
            for matrix in matrices
        ]
        return pa.StructArray.from_arrays(lists, ["code", "keys"])

    encoded = leaders.select(
        "id",
        "label",
        size("embedding").alias("dimensions"),
        encode("embedding").alias("coded"),
    )
    buckets = posexplode_outer("coded.keys").alias("table", "key")
    return encoded.select("id", "label", "dimensions", "coded.code", buckets)


def _build_candidate_mask(tile: pa.Table, coder: BinaryCoder) -> np.ndarray:
    packed = to_matrix(tile["code"]).astype(np.int8).view(np.uint8)
    bits = np.unpackbits(packed, axis=1, count=coder.projection.shape[1])
    return build_pair_mask(tile) & coder.retrieved_in(tile["table"][0].as_py(), bits)


def _retrieve_candidates(
    entries: DataFrame, coder: BinaryCoder, block_vectors: int
) -> DataFrame:
    """Return the entries that belong to at least one candidate pair in their bucket."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        pair_mask = _build_candidate_mask(tile, coder)
        return tile.select(["id", "table", "key", "code"]).filter(
            pair_mask.any(axis=0) | pair_mask.any(axis=1)
        )

    schema = "id bigint, table int, key bigint, code array<tinyint>"
    candidates = map_tiles(
        entries, _BUCKET_KEY, lit(1), block_vectors, filter_candidates, schema
    )
    return candidates.distinct()


def _rerank(tile: pa.Table, coder: BinaryCoder, threshold: float) -> pa.Table:
    vectors = to_matrix(tile["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    similarities = vectors @ vectors.T / np.outer(norms, norms)
    return summarise_edges(
        tile, _build_candidate_mask(tile, coder) & (similarities >= threshold)
    )
