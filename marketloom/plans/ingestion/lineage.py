"""Lineage metadata that links each loaded row to its ingestion run."""

import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

MARKET_API = "MARKET_API"
FILING_REGISTRY = "FILING_REGISTRY"


@dataclass(frozen=True)
class IngestionRun:
    """Metadata for one load. The ID and timestamp are fixed at creation, so retried tasks write the same values."""

    source_system: str = MARKET_API
    ingestion_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    loaded_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "ingestion_id": lit(self.ingestion_id),
                "source_system": lit(self.source_system),
                "loaded_at": lit(self.loaded_at),
            }
        )
