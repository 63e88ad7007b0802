"""A two-level inverted file (IVF) index: passages are clustered by direction into coarse regions and finer cells.

The region count is the cube root of the passage count, so region centroids are small enough to send to every task:
10,000 for a trillion passages. The cell count grows with the data, so cell centroids stay in a distributed table.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    lit,
    pmod,
    xxhash64,
)

from marketloom.jobs import job
from marketloom.operators.arrays import list_parent_indices, to_matrix, normalise_rows
from marketloom.operators.joins import broadcast_if_small
from marketloom.operators.kmeans import (
    assign_cluster,
    nearest,
    fit_coarse_centroids,
    init_centroids,
)
from marketloom.operators.matching import RankingSpec, ScoreTile, find_top_matches
from marketloom.plans.retrieval.vectors import (
    HITS_PER_QUESTION,
    read_questions_and_passages,
    get_vector_hits,
    with_usable_embedding,
)
from marketloom.sources.schemas import SERVICE_EMBEDDING_DIM
from marketloom.sources.scratch import materialize, materialize_with_metrics
from marketloom.sources.warehouse import Table, Warehouse

REGIONS_TABLE = "index/regions"
CELLS_TABLE = "index/cells"
ENTRIES_TABLE = "index/passages"

# Regions are hash-partitioned into segments of about this many passages; one task clusters each segment into cells.
_SEGMENT_PASSAGES = 32_000
_CALIBRATION_QUERY_COUNT = 200


@dataclass(frozen=True)
class _Regions:
    """The non-empty regions of an index and the number to probe per question."""

    numbers: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    probes: int

    def nearest_first(self, embeddings: pa.Array) -> np.ndarray:
        return np.argsort(
            -to_matrix(embeddings) @ normalise_rows(self.centres).T,
            axis=1,
            kind="stable",
        )

    def choose_for(self, questions: DataFrame, k: int) -> DataFrame:
        """Add a ``groups`` column of the nearest regions to probe, extended as needed to cover ``k`` passages."""

        @arrow_udf("array<bigint>")
        def select_probe_regions(embeddings: pa.Array) -> pa.Array:
            order = self.nearest_first(embeddings)
            passages_before = self.sizes[order].cumsum(axis=1) - self.sizes[order]
            is_probed = (np.arange(order.shape[1]) < self.probes) | (
                passages_before < k
            )
            return pa.array(
                [self.numbers[indices[mask]] for indices, mask in zip(order, is_probed)]
            )

        return questions.withColumn("groups", select_probe_regions("embedding"))


def build_index(
    passages: DataFrame, warehouse: Warehouse, target_recall: float = 0.99
) -> None:
    """Cluster all passages with valid embeddings and write the region, cell and entry tables.

    Region and cell probe counts are calibrated to ``target_recall`` using the exact nearest neighbours of sampled
    passages, so poorly clustered data slows the search rather than reducing recall.
    """
    vectors = with_usable_embedding(passages).select("passage_id", "embedding")
    num_vectors = vectors.count()
    if num_vectors:
        centroids = fit_coarse_centroids(
            vectors.toDF("id", "vector"), num_vectors, math.ceil(num_vectors ** (1 / 3))
        )
    else:
        centroids = np.zeros((1, SERVICE_EMBEDDING_DIM))
    assigned = vectors.withColumn(
        "region",
        assign_cluster("embedding", centroids, centroids)["cluster"].cast("bigint"),
    )
    sizes = (
        assigned.groupBy("region")
        .agg(F.count("*").alias("size"))
        .toArrow()
        .sort_by("region")
    )
    region_ids = sizes["region"].to_numpy()
    region_metadata = sizes.append_column(
        "centre", pa.array(list(centroids[region_ids]), pa.list_(pa.float64()))
    )
    regions_df = warehouse.spark.createDataFrame(region_metadata)

    segment = pmod(xxhash64("passage_id"), ceil(col("size") / _SEGMENT_PASSAGES))
    schema = "region bigint, cell bigint, passage_id bigint, embedding array<float>, size bigint, centre array<double>"
    with_region_size = assigned.join(
        broadcast_if_small(regions_df.drop("centre"), len(region_ids)), "region"
    )
    clustered = with_region_size.groupBy("region", segment).applyInArrow(
        _cluster_into_cells, schema
    )
    entries = _entries_table(warehouse).stage(clustered).publish()
    cells = warehouse.write(
        CELLS_TABLE,
        entries.filter("cell = passage_id").select("region", "cell", "size", "centre"),
    )

    regions = _Regions(
        region_ids, centroids[region_ids], sizes["size"].to_numpy(), len(region_ids)
    )
    region_probes, cell_probes = _calibrate_probe_counts(
        regions, cells, entries, (1 + target_recall) / 2
    )
    version = warehouse.table(ENTRIES_TABLE).version
    settings = {
        "region_probes": region_probes,
        "cell_probes": cell_probes,
        "entries_version": version,
    }
    warehouse.write(
        REGIONS_TABLE,
        regions_df.withColumns({name: lit(value) for name, value in settings.items()}),
    )


def _entries_table(warehouse: Warehouse) -> Table:
    """Return the entries table, partitioned by region so that a search reads only the partitions it probes."""
    return warehouse.table(ENTRIES_TABLE, period=col("region"))


def _cluster_into_cells(segment: pa.Table) -> pa.Table:
    """Cluster a segment's passages into cells and return them sorted by cell.

    A cell's ID is its smallest passage ID, and only that passage's row stores the cell's size and centroid.
    """
    segment = segment.sort_by("passage_id")
    vectors = normalise_rows(to_matrix(segment["embedding"]))
    centroids = init_centroids(vectors, math.isqrt(len(vectors)))
    cluster_ids, first_indices, labels, sizes = np.unique(
        nearest(vectors, centroids), True, True, True
    )
    metadata_indices = pa.array(
        labels, mask=first_indices[labels] != np.arange(len(labels))
    )
    columns = {
        "region": segment["region"],
        "cell": segment["passage_id"].take(first_indices[labels]),
        "passage_id": segment["passage_id"],
        "embedding": segment["embedding"],
        "size": pa.array(sizes).take(metadata_indices),
        "centre": pa.array(list(centroids[cluster_ids])).take(metadata_indices),
    }
    return pa.table(columns).sort_by("cell")


def _calibrate_probe_counts(
    regions: _Regions, cells: DataFrame, entries: DataFrame, recall: float
) -> tuple[int, int]:
    """Return the region and cell probe counts needed to reach ``recall`` at each level on sampled queries."""
    sample = entries.orderBy(xxhash64("passage_id")).limit(_CALIBRATION_QUERY_COUNT)
    queries = materialize(
        sample.select(col("passage_id").alias("question_id"), "embedding")
    )
    # The sample size is capped, so the hits are small enough to broadcast.
    hits = broadcast(
        get_vector_hits(queries, entries, HITS_PER_QUESTION + 1).filter(
            "question_id <> passage_id"
        )
    )
    neighbours = (
        entries.select("passage_id", "region", "cell")
        .join(hits, "passage_id")
        .join(queries, "question_id")
    )
    neighbours = neighbours.toArrow()
    if not neighbours.num_rows:
        return 1, 1
    matches = (
        regions.numbers[regions.nearest_first(neighbours["embedding"])]
        == neighbours["region"].to_numpy()[:, None]
    )
    regions = replace(
        regions, probes=math.ceil(np.quantile(matches.argmax(axis=1) + 1, recall))
    )
    reachable = neighbours.filter(matches.argmax(axis=1) < regions.probes).select(
        ["question_id", "cell"]
    )

    depth = 256
    while True:
        ranked_cells = _find_nearest_cells(
            regions.choose_for(queries, HITS_PER_QUESTION), cells, depth
        ).toArrow()
        cell_ranks = (
            reachable.join(ranked_cells, ["question_id", "cell"])["hit_rank"]
            .fill_null(depth + 1)
            .to_numpy()
        )
        if (cell_probes := math.ceil(np.quantile(cell_ranks, recall))) <= depth:
            return regions.probes, cell_probes
        depth *= 4


def _make_group_scorer(
    questions: pa.Table,
) -> Callable[[pa.RecordBatch], Iterator[ScoreTile]]:
    """Build a cosine scorer that compares each row only with questions whose ``groups`` contain its ``group``."""
    question_ids = questions["question_id"].to_numpy()
    query_vectors = normalise_rows(to_matrix(questions["embedding"]))
    parent_idx = list_parent_indices(questions["groups"])
    probe_groups = pc.list_flatten(questions["groups"]).to_numpy()

    def score_batch(batch: pa.RecordBatch) -> Iterator[ScoreTile]:
        groups = batch["group"].to_numpy()
        vectors = normalise_rows(to_matrix(batch["embedding"]))
        for group in np.intersect1d(groups, probe_groups):
            query_idx = parent_idx[probe_groups == group]
            row_idx = np.flatnonzero(groups == group)
            yield ScoreTile(
                question_ids[query_idx],
                row_idx,
                query_vectors[query_idx] @ vectors[row_idx].T,
            )

    return score_batch


def _find_nearest_cells(
    questions: DataFrame, cells: DataFrame, count: int
) -> DataFrame:
    centroids = cells.selectExpr(
        "cell", "region", "region AS group", "centre AS embedding"
    )
    return find_top_matches(
        questions,
        centroids,
        _make_group_scorer,
        count,
        RankingSpec(key=("cell", "region")),
    )


def select_probe_cells(
    questions: DataFrame, warehouse: Warehouse, k: int = HITS_PER_QUESTION
) -> DataFrame:
    """Return one row per question and ``cell`` to probe in a top-``k`` search, skipping invalid embeddings."""
    metadata = warehouse.read(REGIONS_TABLE).toArrow().sort_by("region")
    cells = warehouse.read(CELLS_TABLE)
    if not metadata.num_rows:
        return warehouse.spark.createDataFrame(
            [], "question_id bigint, cell bigint, region bigint"
        )
    config = metadata.slice(0, 1).to_pylist()[0]
    if config["entries_version"] != warehouse.table(ENTRIES_TABLE).version:
        raise RuntimeError(
            "The index is being rebuilt, or its last rebuild didn't finish"
        )
    regions = _Regions(
        metadata["region"].to_numpy(),
        to_matrix(metadata["centre"]),
        metadata["size"].to_numpy(),
        config["region_probes"],
    )
    queries = regions.choose_for(
        with_usable_embedding(questions).select("question_id", "embedding"), k
    )
    return _find_nearest_cells(queries, cells, max(config["cell_probes"], k)).select(
        "question_id", "cell", "region"
    )


def search_index(
    questions: DataFrame, warehouse: Warehouse, k: int = HITS_PER_QUESTION
) -> DataFrame:
    """Return the top ``k`` passages from each question's probed cells, scored by exact cosine similarity."""
    table = _entries_table(warehouse)
    probes, metrics = materialize_with_metrics(
        select_probe_cells(questions, warehouse, k),
        count=F.count("*"),
        regions=collect_set(table.partition),
    )
    groups = probes.groupBy("question_id").agg(collect_list("cell").alias("groups"))
    queries = questions.select("question_id", "embedding").join(groups, "question_id")
    entries = table.read(metrics["regions"]).join(
        broadcast_if_small(probes, metrics["count"]), "cell", "left_semi"
    )
    return find_top_matches(
        queries,
        entries.selectExpr("passage_id", "embedding", "cell AS group"),
        _make_group_scorer,
        k,
    )


@job
def approx_vector_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = HITS_PER_QUESTION,
) -> DataFrame:
    """Build and write the passage index, then retrieve each question's approximate nearest neighbours.

    Later questions can reuse the index through ``search_index``.
    """
    questions, passages = read_questions_and_passages(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    build_index(passages, warehouse)
    return search_index(questions, warehouse, k)
