import numpy as np
import pyarrow as pa

from marketloom.llm.binary_codes import fit_coder, fit_rotation
from marketloom.llm.embedding_dedup import cluster_embeddings
from marketloom.operators.arrays import normalise_rows
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    collect_by_id,
    reference_components,
)


def embeddings(spark, vectors, labels, ids=None):
    columns = {
        "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "label": pa.array(labels, pa.int32()),
    }
    return spark.createDataFrame(
        pa.table(columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, columns["label"]))
    )


def found(df):
    result = collect_by_id(df, "vec_id")
    assert all(
        row["kept"] == (vec_id == row["component_id"]) for vec_id, row in result.items()
    )
    return {
        vec_id: (row["n_links"], row["component_id"]) for vec_id, row in result.items()
    }


def brute_force_clusters(vectors, labels):
    unit_vectors = normalise_rows(vectors.astype(np.float64))
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels), 1
    )
    return reference_components(range(len(vectors)), np.argwhere(adjacency).tolist())


def test_recall_against_brute_force_is_high_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(1500, 64)) + 0.3
    vectors = np.vstack(
        [originals, originals + rng.normal(size=originals.shape) * 0.39]
    ).astype(np.float32)
    labels = np.tile(rng.integers(2, size=1500), 2)
    expected = brute_force_clusters(vectors, labels)
    result = found(
        cluster_embeddings(embeddings(spark, vectors.tolist(), labels), fit_rows=1000)
    )
    assert all(result[vec_id] in (expected[vec_id], (0, vec_id)) for vec_id in expected)
    linked_ids = [vec_id for vec_id, (n_links, _) in expected.items() if n_links]
    assert 1000 < len(linked_ids) < 2900
    assert (
        np.mean([result[vec_id] == expected[vec_id] for vec_id in linked_ids]) >= 0.99
    )


def test_skewed_cluster_of_exact_and_near_duplicates_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(450, 32)).astype(np.float32)
    vectors[:150] = vectors[0] + vectors[:150] * 0.1
    vectors[150:200] = vectors[7]
    labels = (np.arange(450) % 10 == 0).astype(int)
    clusters = cluster_embeddings(
        embeddings(spark, vectors.tolist(), labels), block_vectors=40
    )
    assert found(clusters) == brute_force_clusters(vectors, labels)


def test_invalid_vectors_have_no_links_and_duplicate_ids_count_once(spark):
    invalid = [
        None,
        [],
        [0, 0, 0],
        [1, None, 2],
        [1, float("nan"), 2],
        [1, float("-inf"), 2],
    ] * 2
    valid = [
        [1, 2, 3],
        [1, 2, 3],
        [2, 4, 6.1],
        [1, 2, 3, 0],
        [1, 2, 3],
        [1, 2, 3],
        [1, 2, 3],
    ]
    df = embeddings(
        spark,
        invalid + valid,
        [1] * 17 + [None, None],
        [*range(12), 20, 20, 21, 22, None, 23, 24],
    )
    singletons = {vec_id: (0, vec_id) for vec_id in [*range(12), 22, 23, 24]}
    assert found(cluster_embeddings(df)) == singletons | {20: (1, 20), 21: (1, 20)}


def test_empty_input_returns_no_rows(spark):
    assert found(cluster_embeddings(embeddings(spark, [], []))) == {}


def test_fitted_rotation_reduces_quantisation_error_and_bits_are_balanced():
    points = np.random.default_rng(3).normal(size=(2000, 16)) * np.geomspace(3, 0.2, 16)
    rotated = [
        points @ fit_rotation(points, np.random.default_rng(0), steps)
        for steps in (0, 20)
    ]
    error_before, error_after = (
        np.square(np.sign(coords) - coords).sum() for coords in rotated
    )
    assert error_after < 0.98 * error_before
    bit_means = (
        fit_coder(points + 0.4, 0.93, 6, 0.99, seed=0).bits(points + 0.4).mean(axis=0)
    )
    assert np.abs(bit_means - 0.5).max() < 0.06
