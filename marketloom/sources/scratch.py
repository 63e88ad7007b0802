"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from marketloom.operators.joins import broadcast_if_small
from marketloom.sources.files import Location


def new_scratch_dir(spark: SparkSession, prefix: str) -> Location:
    """A folder that nothing has used yet, below the shared folder named by ``spark.checkpoint.dir``."""
    return (
        Location(spark, _get_checkpoint_dir(spark))
        / "marketloom"
        / f"{prefix}-{uuid.uuid4().hex}"
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketloom-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back.

    This truncates its lineage, avoids recomputation on reuse, and gives Spark accurate size statistics
    for choosing between a broadcast join and a shuffle join.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_dir(spark, "intermediate")
    rows.write.parquet(scratch_dir.path)
    return spark.read.schema(rows.schema).parquet(scratch_dir.path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return the named aggregates, computed during the write."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return materialized, observation.get


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join, adding a broadcast hint if its row count is small."""
    materialized, metrics = materialize_with_metrics(rows, rows_written=count("*"))
    return broadcast_if_small(materialized, metrics["rows_written"])


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for reuse within the context. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
