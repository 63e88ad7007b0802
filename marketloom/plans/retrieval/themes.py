"""Cluster passage embeddings into themes."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketloom.jobs import job
from marketloom.operators.kmeans import fit_clusters, assign_cluster
from marketloom.plans.retrieval.vectors import with_usable_embedding
from marketloom.sources.inputs import read_input
from marketloom.sources.schemas import PASSAGE_VECTORS
from marketloom.sources.warehouse import Warehouse

CENTROIDS_TABLE = "gold/passage_themes"
_CENTROIDS_SCHEMA = "cluster_id bigint, cluster_size bigint, centre array<double>"
_ASSIGNMENTS_SCHEMA = (
    "passage_id bigint, cluster_id bigint, cluster_size bigint, distance double"
)


@job
def cluster_passage_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 16
) -> DataFrame:
    """Fit ``k`` clusters to the valid passage embeddings, write the centroids, and return the cluster assignments.

    A cluster's ID is its smallest passage ID, and ``distance`` is measured to the cluster mean.
    """
    passages = with_usable_embedding(
        read_input(spark, data_dir, PASSAGE_VECTORS)
    ).select("passage_id", "embedding")
    model = fit_clusters(passages.toDF("id", "vector"), k)
    warehouse = Warehouse(spark, output_dir)
    if model is None:
        warehouse.write(CENTROIDS_TABLE, spark.createDataFrame([], _CENTROIDS_SCHEMA))
        return spark.createDataFrame([], _ASSIGNMENTS_SCHEMA)

    centroids = pa.table(
        {
            "cluster_id": model.first_ids,
            "cluster_size": model.sizes,
            "centre": list(model.means),
        }
    )
    warehouse.write(CENTROIDS_TABLE, spark.createDataFrame(centroids))
    assignments = passages.select(
        "passage_id",
        assign_cluster("embedding", model.anchors, model.means).alias("place"),
    )
    cluster_index = col("place.cluster")
    return assignments.select(
        "passage_id",
        lit(model.first_ids.tolist())[cluster_index].cast("bigint").alias("cluster_id"),
        lit(model.sizes.tolist())[cluster_index].cast("bigint").alias("cluster_size"),
        "place.distance",
    )
