"""Connected components of a graph stored as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from marketloom.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``(node, neighbour)`` with its connected ``component``.

    The label is an arbitrary node of the component. Nodes that have only self-loops are excluded.

    Each iteration maps every node to a representative, the node with the smallest hash among itself and its
    neighbours, and continues with the edges between representatives. The graph shrinks by a constant factor in
    expectation, so even a long chain takes only O(log n) iterations (randomised contraction; Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020). A node's neighbours are never collected in one place.
    """
    edges_df, edge_count = _deduplicate_edges(edges_df)
    contractions = []
    while edge_count:
        # Use each seed twice so that a hub's representative absorbs the hub's other neighbours in the next iteration.
        representatives_df = materialize(
            _choose_representatives(edges_df, seed=len(contractions) // 2)
        )
        contractions.append(representatives_df)
        contracted_edges_df = (
            edges_df.join(representatives_df, "node")
            .join(representatives_df.toDF("neighbour", "other_leader"), "neighbour")
            .select(col("leader").alias("node"), col("other_leader").alias("neighbour"))
        )
        edges_df, edge_count = _deduplicate_edges(contracted_edges_df)

    labels_df = (contractions.pop() if contractions else edges_df).toDF(
        "node", "component"
    )
    for representatives_df in reversed(contractions):
        labels_df = representatives_df.join(
            labels_df.withColumnRenamed("node", "leader"), "leader", "left"
        ).select("node", coalesce("component", "leader").alias("component"))
    return labels_df


def _deduplicate_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    endpoint_cols = ("node", "neighbour")
    canonical_df = (
        edges_df.filter("node <> neighbour")
        .select(least(*endpoint_cols), greatest(*endpoint_cols))
        .toDF(*endpoint_cols)
    )
    deduplicated_df, metrics = materialize_with_metrics(
        canonical_df.distinct(), links=count("*")
    )
    return deduplicated_df, metrics["links"]


def _choose_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str):
        return struct(
            xxhash64(lit(seed), node_col).alias("hash"), col(node_col).alias("name")
        )

    min_endpoint = least(build_sort_key("node"), build_sort_key("neighbour")).alias(
        "first_end"
    )
    candidates_df = edges_df.select(
        explode(array("node", "neighbour")).alias("node"), min_endpoint
    )
    return candidates_df.groupBy("node").agg(F.min("first_end")["name"].alias("leader"))
