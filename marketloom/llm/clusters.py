"""Shared steps for near-duplicate detection: exact-duplicate grouping, bounding per-task work and cluster labelling.

Candidate rows are bucketed into *cells*. Each cell, regardless of size, is split into blocks of bounded weight,
and each pair of its blocks forms a *tile* that is searched by one task. Row pairs are never emitted: for each
matched row, a tile outputs only its edge count and a representative row from its connected component.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from marketloom.operators.components import connected_components
from marketloom.operators.joins import join_skewed
from marketloom.sources.scratch import materialize

EDGE_SUMMARY_SCHEMA = "id bigint, links bigint, root bigint"


def group_exact_duplicates(df: DataFrame) -> DataFrame:
    """Add ``leader``, the minimum ``id`` with the same ``digest``, and ``copies``, the number of ids sharing it.

    Null digests never match each other. Rows with a null id are dropped, and an id with multiple digests keeps
    the smallest non-null one. All other columns must be functionally dependent on the digest.
    """
    value_columns = [column for column in df.columns if column != "id"]
    min_row = F.min(
        struct(isnull("digest").alias("_lacks_digest"), *value_columns)
    ).alias("first")
    deduped = (
        df.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(min_row)
        .select("id", "first.*")
        .drop("_lacks_digest")
    )
    digest_groups = (
        deduped.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("id").alias("leader"), count("*").alias("copies"))
    )
    singleton_defaults = {
        "leader": coalesce("leader", "id"),
        "copies": coalesce("copies", lit(1)),
    }
    return materialize(
        join_skewed(deduped, digest_groups, ["digest"], "left").withColumns(
            singleton_defaults
        )
    )


def map_tiles(
    members: DataFrame,
    cell: Sequence[str],
    weight: Column,
    block_weight: int,
    search: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash-partition each cell into blocks of roughly ``block_weight`` and apply ``search`` to every tile.

    Each tile has a ``block`` column, which ``build_pair_mask`` uses to select the pairs that the tile must compare.
    """
    required_blocks = ceil(F.sum(least(weight, lit(block_weight))) / block_weight)
    split_cells = (
        members.groupBy(*cell).agg(required_blocks.alias("blocks")).filter("blocks > 1")
    )
    num_blocks = coalesce("blocks", lit(1))
    return (
        join_skewed(members, split_cells, cell, "left")
        .withColumn("block", pmod(xxhash64("id"), num_blocks))
        .withColumn("other_block", explode(sequence(lit(0), num_blocks - 1)))
        .withColumn(
            "tile",
            least("block", "other_block") * num_blocks
            + greatest("block", "other_block"),
        )
        .drop("blocks", "other_block")
        .groupBy(*cell, "tile")
        .applyInArrow(search, schema)
    )


def build_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a strictly lower-triangular mask of the row pairs that no other tile in the cell covers."""
    blocks = tile["block"].to_numpy()
    cross_block = blocks[:, None] != blocks
    return np.tril(cross_block if cross_block.any() else ~cross_block, -1)


def summarise_edges(tile: pa.Table, adjacency: np.ndarray) -> pa.Table:
    """Reduce a tile's adjacency matrix to one ``EDGE_SUMMARY_SCHEMA`` row per matched row."""
    adjacency = adjacency | adjacency.T
    nodes = np.flatnonzero(adjacency.any(axis=1))
    roots = np.full(len(adjacency), -1)
    for node in nodes:
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    ids = tile["id"].to_numpy()
    return pa.table(
        {
            "id": ids[nodes],
            "links": adjacency[nodes] @ tile["copies"].to_numpy(),
            "root": ids[roots[nodes]],
        }
    )


def label_clusters(members: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``group_exact_duplicates`` output, using its leaders' edge summaries.

    ``n_links`` is the number of directly linked rows, including exact duplicates. ``component_id`` is the minimum
    id in the row's connected component.
    """
    summaries = materialize(summaries)
    edges = summaries.select(col("id").alias("node"), col("root").alias("neighbour"))
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "leader")
    )
    min_ids = components.groupBy("component").agg(F.min("leader").alias("smallest"))
    degrees = summaries.groupBy(col("id").alias("leader")).agg(
        F.sum("links").alias("links")
    )
    leader_labels = join_skewed(components, min_ids, ["component"]).join(
        degrees, "leader"
    )
    return join_skewed(members, leader_labels, ["leader"], "left").select(
        *members.columns,
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        coalesce("smallest", "leader").alias("component_id"),
    )
