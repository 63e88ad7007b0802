"""Versioned model storage. Each version has its own directory and a model card with settings and held-out metrics."""

import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any, TypeVar

from pyspark.ml.util import MLReadable, MLWritable

from marketloom.sources.files import Location
from marketloom.sources.warehouse import Warehouse

Model = TypeVar("Model", bound=MLReadable)


class SavedModel:
    """A model version under ``<warehouse>/models/<name>``. It is complete only once its model card is written."""

    def __init__(self, folder: Location):
        self.files = folder / "model"
        self.card = folder / "card.json"

    def load(self, model_class: type[Model]) -> Model | None:
        """Load the MLlib model, or return None if none was saved because there was no training data."""
        return model_class.load(self.files.path) if self.files.exists() else None

    def write_card(
        self, settings: Mapping[str, Any], held_out_metrics: Mapping[str, Any]
    ) -> None:
        self.card.create_json({"settings": settings, "held_out": held_out_metrics})

    def read_card(self) -> dict | None:
        return self.card.read_json()


def save_model(
    warehouse: Warehouse, name: str, model: MLWritable | None = None
) -> SavedModel:
    """Create a new model version and save the MLlib model to it, if one is given."""
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    saved_model = SavedModel(warehouse.root / "models" / name / version)
    if model is not None:
        model.write().save(saved_model.files.path)
    return saved_model


def get_latest_model(warehouse: Warehouse, name: str) -> SavedModel | None:
    """Return the latest complete version of a model, or None if there is none."""
    folder = warehouse.root / "models" / name
    newest_first = (
        SavedModel(folder / version) for version in reversed(folder.names())
    )
    return next(
        (saved_model for saved_model in newest_first if saved_model.read_card()), None
    )
