"""Define the three candidate classifiers and fit them with their preprocessing."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, Protocol

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType

from riskloom.operators.boosting import BlockBoosting
from riskloom.operators.cleaning import FeatureColumns, clean_features
from riskloom.operators.encoding import (
    VECTOR_COLUMN,
    Encoding,
    FeatureEncoder,
    EncodingStrategy,
    fit_encoding,
    derive_encoding,
)
from riskloom.operators.features import Feature
from riskloom.operators.splits import SEED
from riskloom.runtime import map_concurrently
from riskloom.schema import ID, LABEL, SCORE
from riskloom.sources.scratch import truncate_lineage

# Training makes hundreds of passes. Overhead dominates smaller tasks; larger ones cause memory pressure.
MIN_ROWS_PER_TASK = 2_000
MAX_ROWS_PER_TASK = 500_000

_LABEL = "_label"
_PROBABILITY = "_probability"
OUTPUT_COLUMNS = {
    "probabilityCol": _PROBABILITY,
    "rawPredictionCol": "_raw",
    "predictionCol": "_class",
}
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class Model(Protocol):
    """Interface for models that score raw applications, batch or streaming, with a probability of default."""

    @property
    def name(self) -> str: ...

    @property
    def features(self) -> Sequence[Feature]: ...

    def score(self, rows: DataFrame, output: str = SCORE) -> DataFrame: ...


@dataclass(frozen=True)
class FittedModel:
    """A Spark ML model whose first stage is the feature encoder and whose last is a classifier."""

    name: str
    stages: PipelineModel

    @classmethod
    def of(
        cls, name: str, encoding: Encoding, classifier: Transformer
    ) -> "FittedModel":
        classifier_stages = (
            classifier.stages if isinstance(classifier, PipelineModel) else [classifier]
        )
        return cls(name, PipelineModel([FeatureEncoder(encoding), *classifier_stages]))

    @property
    def features(self) -> Sequence[Feature]:
        return self.stages.stages[0].encoding().features

    def score(self, rows: DataFrame, output: str = SCORE) -> DataFrame:
        return with_default_probability(self.stages, rows, output)


@dataclass(frozen=True)
class Candidate:
    """A candidate classifier. Supports any Spark ML estimator that outputs probabilities."""

    name: str
    recipe: EncodingStrategy
    estimator: Callable[..., Estimator]
    settings: Mapping[str, Any]

    def but(self, **overrides: Any) -> "Candidate":
        """Return a copy of this candidate with the given settings overridden."""
        return replace(self, settings={**self.settings, **overrides})


LOGISTIC = Candidate(
    "logistic", EncodingStrategy.LINEAR, LogisticRegression, {"maxIter": 100}
)
RANDOM_FOREST = Candidate(
    "random_forest",
    EncodingStrategy.FOREST,
    RandomForestClassifier,
    {
        "numTrees": 100,
        "maxDepth": 8,
        "maxBins": 64,
        "featureSubsetStrategy": "sqrt",
        "subsamplingRate": 0.8,
        "minInstancesPerNode": 5,
        # Avoid re-traversing each tree for every row at every level. The fitted trees are unchanged.
        "cacheNodeIds": True,
        "seed": SEED,
    },
)
BOOSTED_TREES = Candidate(
    "boosted_trees",
    EncodingStrategy.BOOSTED,
    BlockBoosting,
    {
        "maxIter": 100,
        "maxDepth": 4,
        "stepSize": 0.05,
        "subsamplingRate": 0.9,
        "featureSubsetStrategy": "0.8",
        "seed": SEED,
    },
)

# Listed in tie-breaking order.
CANDIDATES = (LOGISTIC, RANDOM_FOREST, BOOSTED_TREES)


def fit_candidates(
    rows: DataFrame,
    columns: FeatureColumns,
    candidates: Sequence[Candidate] = CANDIDATES,
    on_fitted: Callable[[FittedModel], None] | None = None,
) -> list[FittedModel]:
    """Fit the candidates concurrently on labelled rows, sharing the category label and median passes.

    ``on_fitted`` is called with each model as soon as it is fitted, so that it can be saved while
    slower candidates are still training.
    """
    train_df = prepare_training_data(rows, columns)
    base_encoding = fit_encoding(
        train_df, columns, EncodingStrategy.BOOSTED
    ).trainable()

    def fit_candidate(candidate: Candidate) -> FittedModel:
        if candidate.recipe is EncodingStrategy.SCALED:
            encoding = fit_encoding(train_df, columns, EncodingStrategy.SCALED)
        else:
            encoding = derive_encoding(base_encoding, candidate.recipe, train_df)
        estimator = candidate.estimator(**candidate.settings)
        classifier = fit_classifier(
            estimator, materialize_examples(encoding.encode(train_df), VECTOR_COLUMN)
        )
        model = FittedModel.of(candidate.name, encoding, classifier)
        if on_fitted:
            on_fitted(model)
        return model

    return map_concurrently(rows.sparkSession, fit_candidate, candidates)


def prepare_training_data(rows: DataFrame, columns: FeatureColumns) -> DataFrame:
    """Clean the rows, partition and sort them deterministically by id, and checkpoint the result.

    Tree models sample rows by position within a partition, so a fixed layout gives the same model
    for any input order and on any cluster. Partition count and size both grow with the row count.
    """
    row_count = rows.count()
    if row_count == 0:
        raise ValueError("there are no labelled rows to train on")
    num_partitions = math.ceil(
        max(math.sqrt(row_count / MIN_ROWS_PER_TASK), row_count / MAX_ROWS_PER_TASK)
    )
    return truncate_lineage(
        clean_features(rows, columns)
        .repartition(num_partitions, ID)
        .sortWithinPartitions(ID)
    )


def materialize_examples(encoded_df: DataFrame, *columns: str) -> DataFrame:
    """Select the label and the given training columns, and truncate their lineage.

    MLlib runs hundreds of stages per fit and serializes the input's full lineage for each one. On a
    wide table, that took longer than the training itself.
    """
    return truncate_lineage(encoded_df.select(LABEL, *columns))


def fit_classifier(
    estimator: Estimator, encoded_df: DataFrame, features_col: str = VECTOR_COLUMN
) -> Transformer:
    """Fit a classifier using internal column names that cannot collide with application columns."""
    column_params = {"featuresCol": features_col, "labelCol": _LABEL, **OUTPUT_COLUMNS}
    # If the training data has no defaults, tree models need label metadata declaring that class.
    # Omit it for logistic regression, which would otherwise predict a default for every row.
    label_metadata = (
        {} if isinstance(estimator, LogisticRegression) else _BINARY_LABEL_METADATA
    )
    train_df = encoded_df.select(
        "*", F.col(LABEL).alias(_LABEL, metadata=label_metadata)
    )
    return estimator.fit(
        train_df,
        {estimator.getParam(name): column_params[name] for name in column_params},
    )


def with_default_probability(
    classifier: Transformer, rows: DataFrame, output: str = SCORE
) -> DataFrame:
    """Apply a classifier, adding its class 1 probability and dropping its other output columns."""
    predictions_df = classifier.transform(rows)
    temp_cols = set(predictions_df.columns) - set(rows.columns)
    return predictions_df.withColumn(
        output, positive_probability(predictions_df, _PROBABILITY)
    ).drop(*temp_cols)


def positive_probability(
    predictions_df: DataFrame, column: str = "probability"
) -> Column:
    """Extract the probability of default from a vector, array or numeric model output.

    Vectors and arrays of class probabilities yield their second element. Numeric values pass through.
    """
    data_type = predictions_df.select(column).schema[0].dataType
    if isinstance(data_type, NumericType):
        return F.col(column).cast("double")
    return F.get(
        column if isinstance(data_type, ArrayType) else vector_to_array(column), 1
    ).cast("double")
