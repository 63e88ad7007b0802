"""Reshard a corpus to new shard capacities while moving as few bytes as possible.

A sharded corpus is described by a *manifest*: one row per Parquet ``file`` with its ``shard``, ``rows`` and
``bytes``. A minimum-cost flow determines how many bytes move from each old shard to each new one. An old shard's
files are treated as one contiguous byte range, where the first block stays in place and each later block is a
transfer. Most files are therefore unchanged or moved whole, and each transfer splits at most one file.

Existing files are never modified or deleted; rewritten files are simply omitted from the new manifest.
"""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    isnull,
    octet_length,
    pmod,
    regexp_extract,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from marketloom.llm.flow import solve_min_cost_flow
from marketloom.operators.joins import join_skewed
from marketloom.sources.scratch import materialize, materialize_lookup

# Duplicate texts within a file move together unless they exceed this fraction of the smallest shard.
_MAX_UNSPLIT_GROUP_FRACTION = 0.02


def document_size(text: Column | str = "text") -> Column:
    """Return a text's UTF-8 byte length (0 for null), plus one byte for its separator."""
    return zeroifnull(octet_length(text)).cast("bigint") + 1


@dataclass(frozen=True)
class ShardedCorpus:
    """A file manifest and the schema of the documents in those files."""

    manifest: DataFrame
    schema: StructType

    def read(self) -> DataFrame:
        """Read all documents, adding ``shard`` and ``slot``, a contiguous zero-based index within the shard.

        These replace any existing columns with the same names.
        """
        shard_window = Window.partitionBy("shard").orderBy(
            "largest_group", "first_hash", "file"
        )
        files = self.manifest.withColumn(
            "first_slot", F.sum("rows").over(shard_window) - col("rows")
        )
        cols = [
            col("doc")[name].alias(name)
            for name in self.schema.names
            if name.lower() not in ("shard", "slot")
        ]
        return _scan(files, self.schema).select(
            *cols, "shard", (col("first_slot") + col("row")).alias("slot")
        )


def write_shards(
    docs: DataFrame, shard: Column, output_dir: str, file_bytes: int = 128 << 20
) -> ShardedCorpus:
    """Write documents to a new directory, partitioned by the zero-based shard number from the ``shard`` expression.

    Files in the largest shard hold about ``file_bytes`` each. Duplicate texts within a shard are co-located in one
    file unless their total size exceeds ``file_bytes``.
    """
    text_hash = xxhash64("text").alias("text_hash")
    sharded = docs.select(
        struct(docs["*"]).alias("doc"), shard.cast("int").alias("shard"), text_hash
    )
    sizes = sharded.rollup("shard", "text_hash").agg(
        F.sum(document_size("doc.text")).alias("bytes")
    )
    is_large = isnull("text_hash") | (col("bytes") > file_bytes)
    large_groups = materialize(sizes.filter(isnotnull("shard") & is_large))
    max_shard_bytes, max_shard_id = large_groups.agg(
        F.max("bytes"), F.max("shard")
    ).first()
    files_per_shard = math.ceil((max_shard_bytes or 1) / file_bytes)
    flagged = join_skewed(
        sharded,
        materialize_lookup(large_groups.dropna()),
        ["shard", "text_hash"],
        "left",
    )
    bucket = pmod(
        F.hash("text_hash", when(isnotnull("bytes"), spark_partition_id())),
        files_per_shard,
    )
    bucketed = flagged.withColumn("file_no", col("shard") * files_per_shard + bucket)
    repartitioned = bucketed.repartitionById(
        ((max_shard_id or 0) + 1) * files_per_shard, "file_no"
    )
    return ShardedCorpus(_write(repartitioned, docs.schema, output_dir), docs.schema)


def equal_capacities(corpus: ShardedCorpus, num_shards: int) -> list[int]:
    """Return the smallest equal capacities for ``num_shards`` shards that together hold the corpus."""
    return [
        math.ceil((corpus.manifest.agg(F.sum("bytes")).first()[0] or 0) / num_shards)
    ] * num_shards


def reshard(
    corpus: ShardedCorpus,
    capacities: Sequence[int],
    output_dir: str,
    cost: Callable[[int, int], int] = operator.ne,
) -> ShardedCorpus:
    """Reshard the corpus to the given capacities in bytes, rewriting the affected files to a new directory.

    ``cost`` gives the per-byte cost of moving from an old shard to a new one: by default 0 for the same shard and 1
    otherwise. Documents are never split, so each block boundary can be off by half a document or half a small group
    of duplicate texts. Raises ``ValueError`` if the capacities can't hold the corpus.

    Every row, including duplicates and rows with nulls, keeps all its columns and is assigned to exactly one shard.
    A null or empty text has size 1. Ties are broken by a hash of the text. An empty corpus stays empty.
    """
    blocks = _plan_blocks(corpus.manifest, capacities, cost)
    # Sort large duplicate groups first so they stay in place, and small ones last, where the block boundaries fall.
    shard_window = Window.partitionBy("shard").orderBy(
        desc("largest_group"), "first_hash", "file"
    )
    files = materialize(
        corpus.manifest.withColumn(
            "start", F.sum("bytes").over(shard_window) - col("bytes")
        )
        .join(blocks, "shard")
        .withColumn(
            "blocks", F.filter("blocks", lambda block: block["end"] > col("start"))
        )
        .withColumn("is_cut", col("blocks")[0]["end"] < col("start") + col("bytes"))
        .withColumn("target", col("blocks")[0]["target"])
    )
    moved_files = files.filter("NOT is_cut AND target <> shard").select(
        "file", col("target").alias("shard")
    )
    moved = _scan(moved_files, corpus.schema).select("doc", "shard")
    max_unsplit_bytes = _MAX_UNSPLIT_GROUP_FRACTION * min(
        filter(None, capacities), default=0
    )
    split = _assign_target_shards(
        _scan(files.filter("is_cut"), corpus.schema), max_unsplit_bytes
    )

    reused = files.filter("NOT is_cut AND target = shard").select(
        *corpus.manifest.columns
    )
    return ShardedCorpus(
        reused.unionByName(_write(moved.unionByName(split), corpus.schema, output_dir)),
        corpus.schema,
    )


def _plan_blocks(
    manifest: DataFrame, capacities: Sequence[int], cost: Callable[[int, int], int]
) -> DataFrame:
    """Return the ordered ``blocks`` of each old shard, each with its ``end`` byte offset and ``target`` shard."""
    sizes = dict(sorted(manifest.groupBy("shard").sum("bytes").collect()))
    costs = np.array(
        [cost(old, new) for old in sizes for new in range(len(capacities))], np.int64
    )
    flow = solve_min_cost_flow(
        list(sizes.values()), capacities, costs.reshape(len(sizes), len(capacities))
    )
    plan = []
    for shard, bytes_by_target in zip(sizes, flow):
        targets = sorted(np.flatnonzero(bytes_by_target).tolist(), key=shard.__ne__)
        plan.append(
            (shard, list(zip(np.cumsum(bytes_by_target[targets]).tolist(), targets)))
        )
    return manifest.sparkSession.createDataFrame(
        plan, "shard int, blocks array<struct<end: bigint, target: int>>"
    )


def _assign_target_shards(df: DataFrame, max_unsplit_bytes: float) -> DataFrame:
    """Assign each row of a split file to the target shard of the block that contains its midpoint."""
    group_window = Window.partitionBy("file", "text_hash")
    file_window = Window.partitionBy("file").orderBy(
        desc("group_size"), "text_hash", "row"
    )
    midpoint = when(
        col("group_size") <= max_unsplit_bytes,
        F.max("end").over(group_window) - col("group_size") / 2,
    ).otherwise(col("end") - col("size") / 2)
    return (
        df.withColumns(
            {"size": document_size("doc.text"), "text_hash": xxhash64("doc.text")}
        )
        .repartition("file")
        .withColumn("group_size", F.sum("size").over(group_window))
        .withColumn("end", col("start") + F.sum("size").over(file_window))
        .withColumn("middle", midpoint)
        .select(
            "doc",
            F.filter("blocks", lambda block: block["end"] > col("middle"))[0][
                "target"
            ].alias("shard"),
        )
    )


def _scan(files: DataFrame, schema: StructType) -> DataFrame:
    """Read each row of the given files as a ``doc`` struct with its ``row`` index, joined to its file's metadata."""
    files = materialize_lookup(files)
    paths = [unquote(row["file"]) for row in files.select("file").collect()]
    return _with_file_metadata(
        files.sparkSession.read.schema(schema).parquet(*paths), schema
    ).join(files, "file")


def _with_file_metadata(df: DataFrame, schema: StructType) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    doc = struct(*[df[f"`{name}`"] for name in schema.names])
    return df.select(
        doc.alias("doc"),
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("row"),
    )


def _write(df: DataFrame, schema: StructType, path: str) -> DataFrame:
    """Write the ``doc`` structs partitioned by ``shard``, and return the manifest of the written files."""
    # Choose a partition column name that doesn't collide with any document column.
    shard_col = "shard"
    while shard_col in map(str.lower, schema.names):
        shard_col = f"in_{shard_col}"
    df.select("doc.*", col("shard").alias(shard_col)).write.partitionBy(
        shard_col
    ).parquet(path, compression="zstd")
    written = _with_file_metadata(
        df.sparkSession.read.schema(schema).parquet(path), schema
    )
    groups = written.groupBy("file", xxhash64("doc.text").alias("text_hash")).agg(
        count("*").alias("rows"), F.sum(document_size("doc.text")).alias("bytes")
    )
    files = groups.groupBy("file").agg(
        F.sum("rows").alias("rows"),
        F.sum("bytes").alias("bytes"),
        F.max("bytes").alias("largest_group"),
        F.min("text_hash").alias("first_hash"),
    )
    return materialize(
        files.withColumn(
            "shard", regexp_extract("file", r"shard=(\d+)/[^/]+$", 1).cast("int")
        )
    )
