"""Audit reports for completed loads, stored in the warehouse as one small JSON file per load."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from marketloom.plans.ingestion.lineage import IngestionRun
from marketloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_REPORTS_DIR = "audit/load_reports"
_REPORT_SCHEMA = """
    feed string, run struct<source_system: string, ingestion_id: string, loaded_at: timestamp>,
    success_count bigint, fail_count bigint, staged_rows bigint, null_key_rows bigint
"""


@dataclass(frozen=True)
class LoadReport:
    """Load metrics: counts of successful and failed responses, and of records staged or rejected for null keys."""

    feed: str
    run: IngestionRun
    success_count: int
    fail_count: int
    staged_rows: int
    null_key_rows: int

    def __str__(self) -> str:
        return (
            f"run {self.run.ingestion_id} of feed {self.feed}: {self.success_count} responses succeeded and "
            f"{self.fail_count} failed; {self.staged_rows} rows staged, {self.null_key_rows} set aside for a null key"
        )


def record_load(warehouse: Warehouse, report: LoadReport) -> None:
    """Log a completed load and write its report to the warehouse."""
    logger.info("Finished %s", report)
    (warehouse.root / _REPORTS_DIR / f"{report.run.ingestion_id}.json").create_json(
        asdict(report)
    )


def read_load_reports(warehouse: Warehouse) -> DataFrame:
    """Return one row per completed load in the warehouse, including loads that left their table unchanged."""
    return (
        warehouse.spark.read.schema(_REPORT_SCHEMA)
        .json((warehouse.root / _REPORTS_DIR).path)
        .select("run.*", "*")
        .drop("run")
    )
