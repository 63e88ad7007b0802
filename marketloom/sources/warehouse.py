"""Versioned output tables that follow the write-audit-publish pattern.

A job that fails while overwriting a directory leaves readers with a partial table. Instead, Spark writes each change
as plain Parquet to a new directory, and publishing adds a small JSON manifest of the table's current directories::

    <warehouse>/<layer>/<table>/data/<id>[/part=<label>]/*.parquet
    <warehouse>/<layer>/<table>/versions/00000001.json

Incrementally updated tables are partitioned by a hash bucket of the entity column and, optionally, by time period,
so a batch rewrites only the affected partitions. Each table supports one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from marketloom.operators.keys import require_valid_key
from marketloom.sources.files import Location
from marketloom.sources.scratch import new_scratch_dir

# Bucket count for new tables. Existing tables keep their count regardless of later session settings.
BUCKETS_CONF_KEY = "spark.marketloom.buckets"


class Warehouse:
    """A folder of published tables. Without a path it is a new folder below ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = (
            Location(spark, path) if path else new_scratch_dir(spark, "warehouse")
        )

    def table(
        self, name: str, entity: str | None = None, period: Column | None = None
    ) -> Table:
        """Open a table's latest version, partitioned by ``entity`` hash bucket and by ``period``, if given."""
        return Table(self.root, name, entity, period)

    def table_names(self) -> list[str]:
        """List the published tables across all layers."""
        names = (
            f"{layer}/{name}"
            for layer in self.root.names()
            for name in (self.root / layer).names()
        )
        return [name for name in names if self.table(name).exists]

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the published table."""
        return self.table(name).stage(df).publish()


def read_published(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the published table at a path such as ``/data/warehouse/silver/market_data``."""
    root, *name_parts = table_dir.rstrip("/").rsplit("/", 2)
    return Warehouse(spark, root).read("/".join(name_parts))


class Table:
    """A snapshot of a table as of the time it was opened."""

    def __init__(
        self, root: Location, name: str, entity: str | None, period: Column | None
    ):
        self.spark = root.spark
        self.name = name
        self._root = root
        self._entity = entity
        self._versions = root / name / "versions"
        manifests = self._versions.names()
        self.version = int(manifests[-1].removesuffix(".json")) if manifests else 0
        self._latest = next(
            filter(
                None,
                ((self._versions / file).read_json() for file in reversed(manifests)),
            ),
            {},
        )
        self.buckets = None
        self.partition = None if period is None else period.cast("string")
        if entity:
            default = max(self.spark.sparkContext.defaultParallelism // 2, 4)
            self.buckets = self._latest.get("buckets") or int(
                self.spark.conf.get(BUCKETS_CONF_KEY, str(default))
            )
            self.partition = concat_ws(
                "_", lit(self.partition), pmod(xxhash64(entity), self.buckets)
            )

    @property
    def exists(self) -> bool:
        return bool(self._latest)

    def finished_runs(self) -> set[str]:
        """Return the IDs of the published runs."""
        return set(self._latest.get("runs", ()))

    def partitions_of(self, df: DataFrame) -> tuple[list[str], int]:
        """Return the distinct partition values of ``df`` (at most one per bucket and period) and its row count."""
        return tuple(df.agg(collect_set(self.partition), count("*")).first())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if not self.exists:
            raise FileNotFoundError(
                f"No version of {self.name} has been published in {self._root.path}"
            )
        return self._scan(
            self._folders_of(partitions), StructType.fromJson(self._latest["schema"])
        )

    def stage(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> StagedVersion:
        """Write ``df`` as an unpublished version that replaces the whole table or only the given partitions."""
        return self._staged(self._write(df), df.schema, partitions)

    def stage_unchanged(self) -> StagedVersion:
        """Stage a version with the same data as the latest, to record a no-op run."""
        return StagedVersion(
            self,
            StructType.fromJson(self._latest["schema"]),
            [],
            self._latest["folders"],
        )

    def stage_without(
        self, df: DataFrame, column: str
    ) -> tuple[StagedVersion, DataFrame]:
        """Stage the whole table without the low-cardinality ``column``; also return the written rows including it."""
        write_dir = self._write(df, column)
        return self._staged(write_dir, df.drop(column).schema, None), self._scan(
            [write_dir], df.schema
        )

    def stage_with_rejects(
        self,
        df: DataFrame,
        reason_column: str,
        quarantine: Table,
        partitions: Collection[str] | None = None,
    ) -> tuple[StagedVersion, StagedVersion]:
        """Stage rows with a null ``reason_column`` for this table and the rest for ``quarantine``, in one pass."""
        write_dir = self._write(
            df.withColumn("rejected", col(reason_column).isNotNull()), "rejected"
        )
        return (
            self._staged(
                f"{write_dir}/rejected=false", df.drop(reason_column).schema, partitions
            ),
            quarantine._staged(f"{write_dir}/rejected=true", df.schema, partitions),
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df``, publish the new version and return the whole table."""
        return self.stage(df, partitions=()).publish()

    def append_missing(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Append only the rows whose key isn't already in the table, making the call idempotent."""
        if self.exists:
            df = df.join(self.read().select(*key), list(key), "left_anti")
        return self.append(df)

    def _folders_of(self, partitions: Collection[str] | None) -> list[str]:
        partition_by_path = {
            path: path.partition("/part=")[2]
            for path in self._latest.get("folders", ())
        }
        if partitions and not all(partition_by_path.values()):
            raise ValueError(f"{self.name} isn't divided into partitions")
        selected_partitions = set(
            partition_by_path.values() if partitions is None else partitions
        )
        return [
            path
            for path, partition in partition_by_path.items()
            if partition in selected_partitions
        ]

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        if self.partition is not None:
            # Without the rebalance every task would write a small file into every partition.
            df = df.withColumn("part", self.partition).hint("rebalance", "part")
            partition_by = (*partition_by, "part")
        if self._entity:
            # The writer sorts by partition anyway. Clustering by entity improves compression, also in later merges.
            df = df.sortWithinPartitions(*partition_by, self._entity)
        write_dir = f"{self.name}/data/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet((self._root / write_dir).path)
        return write_dir

    def _staged(
        self,
        write_dir: str,
        schema: StructType,
        replaced_partitions: Collection[str] | None,
    ) -> StagedVersion:
        if self.partition is not None:
            new_dirs = [
                f"{write_dir}/{name}" for name in (self._root / write_dir).names()
            ]
        else:
            new_dirs = [write_dir] if (self._root / write_dir).exists() else []
        retained_dirs = sorted(
            set(self._folders_of(None)) - set(self._folders_of(replaced_partitions))
        )
        return StagedVersion(self, schema, new_dirs, retained_dirs)

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(*[(self._root / p).path for p in paths])
            .select(*schema.names)
        )


@dataclass(frozen=True)
class StagedVersion:
    """A table version that has been written but isn't visible to readers until ``publish`` is called."""

    table: Table
    schema: StructType
    written_folders: list[str]
    kept_folders: list[str]

    def check_key(self, key: Sequence[str]) -> StagedVersion:
        """Raise on duplicate or null keys. Only new partitions are read, so the key must determine the partition."""
        require_valid_key(
            self.table._scan(self.written_folders, self.schema), key, self.table.name
        )
        return self

    def publish(self, run_id: str | None = None) -> DataFrame:
        """Commit this as the table's latest version, record ``run_id`` as finished, and return the whole table.

        Raises ``FileExistsError`` if another version was published since the table was opened.
        """
        table = self.table
        paths = self.kept_folders + self.written_folders
        run_ids = sorted((table.finished_runs() | {run_id}) - {None})
        manifest = {
            "folders": paths,
            "schema": self.schema.jsonValue(),
            "buckets": table.buckets,
            "runs": run_ids,
        }
        (table._versions / f"{table.version + 1:08d}.json").create_json(manifest)
        return table._scan(paths, self.schema)
