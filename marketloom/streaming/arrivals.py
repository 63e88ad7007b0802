"""Streaming file source for a landing directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketloom.sources.schemas import TableSpec
from marketloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FileStream:
    """A file stream over one table's landing directory, checkpointed in ``checkpoint_dir``.

    Without a trigger ``interval`` such as ``"1 minute"``, the query processes the available files and stops.
    """

    spark: SparkSession
    landing_dir: str
    checkpoint_dir: str
    max_files_per_batch: int = 10_000
    interval: str | None = None

    def read(self, schema: str, file_format: str = "parquet") -> DataFrame:
        """Read incoming files as a streaming DataFrame with the given schema."""
        reader = self.spark.readStream.format(file_format).schema(schema)
        return reader.option("maxFilesPerTrigger", self.max_files_per_batch).load(
            self.landing_dir
        )

    def start(
        self, df: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch. It must be idempotent, as a restart may replay a batch."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
            .outputMode("update")
            .option("checkpointLocation", self.checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def open_file_stream(
    warehouse: Warehouse,
    consumer_name: str,
    data_dir: str,
    table: TableSpec,
    landing_dir: str | None,
) -> FileStream:
    """Create a file stream over an input table or its ``landing_dir``, checkpointed per consumer in the warehouse."""
    # A glob pattern lets the path match either a single file or a directory.
    source_path = landing_dir or f"{data_dir}/{{{table.name}.parquet}}"
    return FileStream(
        warehouse.spark, source_path, (warehouse.root / "progress" / consumer_name).path
    )
