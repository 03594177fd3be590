"""Load and serve externally trained Spark ML models.

Each model is a pipeline of string indexers, a median imputer, a vector assembler and a classifier.
As with this package's own models, inputs are cleaned first and absent columns are treated as missing.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import ImputerModel, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.numbers import finite_or_default
from riskloom.functions.sql import project, quote, struct
from riskloom.operators.classifiers import FittedModel, Model, positive_probability
from riskloom.operators.encoding import FeatureEncoder
from riskloom.operators.features import (
    CategoricalFeature,
    Feature,
    NumericFeature,
    add_missing_columns,
)
from riskloom.operators.tree_ensemble import TreeEnsemble
from riskloom.runtime import map_concurrently
from riskloom.schema import SCORE
from riskloom.sources.files import SharedPath

_XGBOOST_STAGE = "SparkXGBClassifier"
_STAGES_BEFORE_XGBOOST = {
    "StringIndexer": StringIndexerModel,
    "Imputer": ImputerModel,
    "VectorAssembler": VectorAssembler,
}


@dataclass(frozen=True)
class ImportedModel:
    """A pipeline of built-in MLlib stages. Its probability column may be a vector or a scalar."""

    name: str
    features: Sequence[Feature]
    stages: PipelineModel

    def score(self, rows: DataFrame, output: str = SCORE) -> DataFrame:
        input_exprs = {
            feature.name: (
                feature.label
                if isinstance(feature, CategoricalFeature)
                else finite_or_default(quote(feature.name))
            )
            for feature in self.features
        }
        input_df = add_missing_columns(rows, input_exprs)
        cleaned_df = project(
            input_df, [], {**input_exprs, "_row": struct(rows.columns)}, wide=True
        )
        classifier = self.stages.stages[-1]
        predictions = self.stages.transform(cleaned_df)
        column = (
            classifier.getOrDefault("probabilityCol")
            if classifier.hasParam("probabilityCol")
            else "probability"
        )
        return predictions.select(
            "_row.*", positive_probability(predictions, column).alias(output)
        )


def import_model(spark: SparkSession, path: str) -> Model:
    """Load a saved pipeline. Pipelines ending in XGBoost do not require the XGBoost library."""
    name = path.rstrip("/").rpartition("/")[2]
    stages_path = SharedPath(spark, f"{path}/stages")
    *preprocessing_folders, classifier_folder = sorted(stages_path.glob("*_*"))
    if _parse_stage_type(classifier_folder) != _XGBOOST_STAGE:
        pipeline = PipelineModel.load(path)
        if isinstance(pipeline.stages[0], FeatureEncoder):
            return FittedModel(name, pipeline)
        return ImportedModel(
            name, list(_features_by_output(pipeline.stages).values()), pipeline
        )

    if (
        unsupported := {_parse_stage_type(folder) for folder in preprocessing_folders}
        - _STAGES_BEFORE_XGBOOST.keys()
    ):
        raise ValueError(
            f"cannot import boosted trees that follow {sorted(unsupported)}"
        )
    *feature_stages, assembler = map_concurrently(
        spark,
        lambda folder: _STAGES_BEFORE_XGBOOST[_parse_stage_type(folder)].load(
            f"{stages_path}/{folder}"
        ),
        preprocessing_folders,
    )
    features = _features_by_output(feature_stages)
    params = json.loads(
        _read_part_files(stages_path / f"{classifier_folder}/metadata")
    )["paramMap"]
    return TreeEnsemble.from_booster(
        name,
        [features[column] for column in assembler.getInputCols()],
        _read_part_files(stages_path / f"{classifier_folder}/model"),
        params.get("missing"),
    )


def _parse_stage_type(stage_folder: str) -> str:
    """Extract the estimator type from a Spark stage folder name, ``<number>_<estimator>_<random>``."""
    return stage_folder.split("_")[1]


def _read_part_files(folder: SharedPath) -> str:
    return "".join(
        (folder / part).read_text() for part in sorted(folder.glob("part-*"))
    )


def _features_by_output(stages: Sequence[Transformer]) -> dict[str, Feature]:
    features: dict[str, Feature] = {}
    for stage in stages:
        if isinstance(stage, (StringIndexerModel, ImputerModel)):
            is_single_column = stage.isSet(stage.inputCol)
            input_columns = (
                [stage.getInputCol()] if is_single_column else stage.getInputCols()
            )
            output_columns = (
                [stage.getOutputCol()] if is_single_column else stage.getOutputCols()
            )
            if isinstance(stage, StringIndexerModel):
                features.update(
                    zip(
                        output_columns,
                        map(
                            CategoricalFeature,
                            input_columns,
                            map(list, stage.labelsArray),
                        ),
                    )
                )
            else:
                features.update(
                    zip(
                        output_columns,
                        map(NumericFeature, input_columns, stage.surrogateDF.first()),
                    )
                )
    return features
