"""Forecasters that are trained once for the tables they read, and found by name afterwards."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml.base import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators import models as M
from panelkit.operators.select import result_columns
from panelkit.plans.training import BOOSTED_TREES, ELASTIC_NET, TrainedModels, train_models
from panelkit.sources.store import TableStore

_LOADERS = {ELASTIC_NET: M.load_linear, BOOSTED_TREES: M.load_boosted}
_SCHEMA = "name string, inputs string, features array<string>, path string"


@dataclass(frozen=True)
class StoredModel:
    """A fitted regressor with the features it was trained on."""

    name: str
    features: list[str]
    model: Model

    def score(self, rows: DataFrame, out: str = "predicted_return") -> DataFrame:
        """Add the prediction ``out``; rows missing one of the model's features are dropped."""
        missing = [name for name in self.features if name not in rows.columns]
        if missing:
            raise ValueError(f"{self.name} needs the features {', '.join(missing)}")
        return M.score_features_with(rows, self.model, self.features, out)


def train_and_store(store: TableStore, features: DataFrame, inputs: str, max_rounds: int = 200) -> TrainedModels:
    """Fit both forecasters and make them the stored ones; ``inputs`` says which state of the tables they know."""
    folder = f"{store.root}/models/{uuid.uuid4().hex[:12]}"
    trained = train_models(features, folder, max_rounds)
    rows = [(name, inputs, trained.features, f"{folder}/{name}") for name in _LOADERS]
    store.replace("models", features.sparkSession.createDataFrame(rows, _SCHEMA).coalesce(1))
    return trained


def find_model(store: TableStore, name: str) -> StoredModel:
    """The stored forecaster ``name``; fails if there is none."""
    row = store.read("models").where(F.col("name") == name).first() if store.has("models") else None
    if row is None:
        raise ValueError(f"unknown model: {name}")
    return StoredModel(name, row.features, _LOADERS[name](row.path))


def ensure_models(store: TableStore, features: DataFrame, inputs: str, max_rounds: int = 200) -> None:
    """Train and store the forecasters unless those stored know the same ``inputs``."""
    if not store.has("models") or store.read("models").where(F.col("inputs") == inputs).isEmpty():
        train_and_store(store, features, inputs, max_rounds)


def score_stored_models(store: TableStore, features: DataFrame) -> DataFrame:
    """Feature rows scored by every stored forecaster, each in a column of its name."""
    for name in _LOADERS:
        features = find_model(store, name).score(features, name)
    return result_columns(features, ["series", "date", "target", *_LOADERS])
