"""K-means over unit-length vectors that is deterministic regardless of input partitioning.

MLlib initialises k-means per partition, may leave clusters empty, and tests convergence on centroid movement
rather than on reassignments; a persisted layout must be reproducible across runs. Input DataFrames have
an ``id`` and a valid ``vector``, which is L2-normalised wherever it is used.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode, struct, xxhash64

from marketloom.operators.arrays import slice_batches, to_matrix, normalise_rows

# Coordinates are summed as integers in units of 2**-44, because integer sums don't depend on their order.
_FIXED_POINT_SCALE = 2.0**44
_SLICE_ROWS = 8192
_DISTANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Clustering:
    """K-means result. Cluster i holds the vectors nearest to ``anchors[i]``; other fields are per-cluster stats."""

    anchors: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    first_ids: np.ndarray


def sample_vectors(
    vectors: DataFrame, total_count: int, sample_size: int
) -> np.ndarray:
    """Sample up to ``sample_size`` of ``total_count`` vectors by id hash and L2-normalise them."""
    hash_fraction = (xxhash64("id") / 2.0**64 + 0.5).alias("draw")
    # Filter first so that the number of rows reaching the limit doesn't grow with the number of tasks.
    sample = (
        vectors.filter(hash_fraction <= 2 * sample_size / total_count)
        .orderBy(hash_fraction, "id")
        .limit(sample_size)
    )
    return normalise_rows(to_matrix(sample.select("vector").toArrow()["vector"]))


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    distances = (centroids**2).sum(axis=1) - 2 * points @ centroids.T
    labels = distances.argmin(axis=1)
    # The matrix product is too imprecise for near ties. Recompute those directly so equal points get the same label.
    tied = (
        distances <= distances.min(axis=1, keepdims=True) + _DISTANCE_TOLERANCE
    ).sum(axis=1) > 1
    for row in np.flatnonzero(tied):
        labels[row] = ((centroids - points[row]) ** 2).sum(axis=1).argmin()
    return labels


def init_centroids(sample: np.ndarray, k: int, attempts: int = 1) -> np.ndarray:
    """Fit up to ``k`` centroids to a sample, keeping the best of ``attempts`` short runs seeded by k-means++."""
    rng = np.random.default_rng(0)
    candidates = []
    for _ in range(attempts):
        centroids = _kmeans_plus_plus(sample, k, rng)
        for _ in range(12):
            labels = nearest(sample, centroids)
            centroids = np.stack(
                [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        candidates.append(centroids)
    return min(
        candidates,
        key=lambda centroids: (
            (sample - centroids[nearest(sample, centroids)]) ** 2
        ).sum(),
    )


def _kmeans_plus_plus(
    sample: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = []
    distances = np.full(len(sample), 4.0)
    while len(centroids) < k and distances.max() > _DISTANCE_TOLERANCE**2:
        centroids.append(sample[rng.choice(len(sample), p=distances / distances.sum())])
        distances = np.minimum(distances, ((sample - centroids[-1]) ** 2).sum(axis=1))
    return np.stack(centroids)


def assign_cluster(
    vector: Column | str, anchors: np.ndarray, means: np.ndarray
) -> Column:
    """Return a struct of the vector's ``cluster`` (nearest anchor) and its ``distance`` to that cluster's mean."""

    @arrow_udf("struct<cluster: int, distance: double>")
    def predict_cluster(vectors: pa.Array) -> pa.Array:
        points = normalise_rows(to_matrix(vectors))
        labels = nearest(points, anchors)
        distances = np.linalg.norm(points - means[labels], axis=1)
        return pa.StructArray.from_arrays(
            [labels.astype(np.int32), distances], ["cluster", "distance"]
        )

    return predict_cluster(vector)


def fit_coarse_centroids(
    vectors: DataFrame, total_count: int, k: int, passes: int = 2
) -> np.ndarray:
    """Fit up to ``k`` centroids for data layout: initialise from a sample, then refine over all vectors."""
    centroids = _kmeans_plus_plus(
        sample_vectors(vectors, total_count, 8 * k), k, np.random.default_rng(0)
    )
    for _ in range(passes):
        centroids = _run_lloyd_iteration(vectors, centroids, centroids)[0].means
    return centroids


def fit_clusters(
    vectors: DataFrame,
    k: int,
    max_reassigned_fraction: float = 0.01,
    max_passes: int = 200,
) -> Clustering | None:
    """Fit ``k`` non-empty clusters, or one per distinct vector if there are fewer. Return None for empty input.

    A small sample is used only to initialise the centroids. Passes over all vectors then continue until at most
    ``max_reassigned_fraction`` of them are closer to another cluster's mean than to their own. Raises
    ``RuntimeError`` if the clusters don't converge within ``max_passes``.
    """
    total_count = vectors.count()
    if not total_count:
        return None
    initial_centroids = init_centroids(
        sample_vectors(vectors, total_count, 64 * k), k, attempts=4
    )
    current, _ = _run_lloyd_iteration(vectors, initial_centroids, initial_centroids)
    for _ in range(max_passes):
        if (
            len(current.means) < k
            and (farthest := _find_farthest_vector(vectors, current)) is not None
        ):
            anchors = np.vstack([current.means, farthest])
            current, _ = _run_lloyd_iteration(vectors, anchors, anchors)
            continue
        updated, reassigned_count = _run_lloyd_iteration(
            vectors, current.means, current.anchors
        )
        if reassigned_count <= max_reassigned_fraction * total_count:
            return current
        current = updated
    raise RuntimeError(
        f"The clusters haven't settled after {max_passes} passes; allow more"
    )


def _find_farthest_vector(
    vectors: DataFrame, clustering: Clustering
) -> np.ndarray | None:
    """Return the vector farthest from its cluster's mean, or None if every vector equals its cluster's mean."""
    distance = assign_cluster("vector", clustering.anchors, clustering.means)[
        "distance"
    ].alias("distance")
    farthest = (
        vectors.select(distance, "vector")
        .agg(F.max(struct("distance", "vector")))
        .first()[0]
    )
    return (
        normalise_rows(np.array([farthest.vector]))
        if farthest.distance > _DISTANCE_TOLERANCE
        else None
    )


def _run_lloyd_iteration(
    vectors: DataFrame, anchors: np.ndarray, prev_anchors: np.ndarray
) -> tuple[Clustering, int]:
    """Assign vectors to ``anchors``; return the non-empty clusters and the count reassigned since ``prev_anchors``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SLICE_ROWS):
            points, ids = (
                normalise_rows(to_matrix(batch["vector"])),
                batch["id"].to_numpy(),
            )
            labels = nearest(points, anchors)
            is_reassigned = labels != nearest(points, prev_anchors)
            scaled_points = np.rint(points * _FIXED_POINT_SCALE).astype(np.int64)
            cluster_masks = {label: labels == label for label in np.unique(labels)}
            yield pa.record_batch(
                {
                    "cluster": list(cluster_masks),
                    "size": [mask.sum() for mask in cluster_masks.values()],
                    "first_id": [ids[mask].min() for mask in cluster_masks.values()],
                    "moved": [
                        is_reassigned[mask].sum() for mask in cluster_masks.values()
                    ],
                    "sums": [
                        scaled_points[mask].sum(axis=0)
                        for mask in cluster_masks.values()
                    ],
                }
            )

    schema = (
        "cluster bigint, size bigint, first_id bigint, moved bigint, sums array<bigint>"
    )
    totals = (
        vectors.mapInArrow(compute_partial_sums, schema)
        .select(
            "cluster",
            "size",
            "first_id",
            "moved",
            posexplode("sums").alias("axis", "units"),
        )
        .groupBy("cluster", "axis")
        .agg(
            F.sum(col("units").cast("decimal(38, 0)")).cast("double").alias("units"),
            F.sum("size").alias("size"),
            F.min("first_id").alias("first_id"),
            F.sum("moved").alias("moved"),
        )
        .toArrow()
        .sort_by([("cluster", "ascending"), ("axis", "ascending")])
    )
    stats = {
        name: totals[name].to_numpy().reshape(-1, anchors.shape[1])
        for name in totals.column_names
    }
    means = stats["units"] / _FIXED_POINT_SCALE / stats["size"]
    clustering = Clustering(
        anchors[stats["cluster"][:, 0]],
        means,
        stats["size"][:, 0],
        stats["first_id"][:, 0],
    )
    return clustering, stats["moved"][:, 0].sum()
