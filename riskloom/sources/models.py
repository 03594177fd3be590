"""Model persistence: a directory of fitted Spark ML models, or a table of boosted trees."""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import literal
from riskloom.operators.classifiers import FittedModel
from riskloom.operators.tree_ensemble import TreeEnsemble
from riskloom.runtime import collect_at_most
from riskloom.sources.files import SharedPath

SERVED_MODEL = "current"


@dataclass(frozen=True)
class ModelFolder:
    """Stores each model and its preprocessing in a subdirectory. ``winner.json`` names the one to serve."""

    path: str

    def save(self, model: FittedModel) -> None:
        model.stages.write().overwrite().save(f"{self.path}/{model.name}")

    def load(self, name: str) -> FittedModel:
        return FittedModel(name, PipelineModel.load(f"{self.path}/{name}"))

    def record_winner(self, spark: SparkSession, name: str, **metadata: Any) -> None:
        payload = json.dumps({"model_name": name, **metadata}, indent=2)
        self._winner_note(spark).write_text(payload)

    def load_winner(self, spark: SparkSession) -> FittedModel:
        return self.load(json.loads(self._winner_note(spark).read_text())["model_name"])

    def _winner_note(self, spark: SparkSession) -> SharedPath:
        return SharedPath(spark, f"{self.path}/winner.json")


def load_saved_model(models_df: DataFrame, name: str = SERVED_MODEL) -> TreeEnsemble:
    """Load one model by name from a saved-models table."""
    matching_df = models_df.filter(f"model_name = {literal(name)}")
    rows = collect_at_most(matching_df, 1, f"saved model named {name!r}")
    if not rows:
        raise LookupError(f"there is no saved model named {name!r}")
    return TreeEnsemble.from_saved(rows[0].asDict())


def load_saved_models(models_df: DataFrame) -> list[tuple[TreeEnsemble, int]]:
    """Load all models from a saved-models table, each paired with its ``model_order``."""
    return [
        (TreeEnsemble.from_saved(row.asDict()), row.model_order)
        for row in models_df.collect()
    ]
