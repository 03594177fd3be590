"""Model release: retrain boosted trees and publish them in the format that scoring jobs load."""

import json
from collections.abc import Mapping, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from riskloom.operators.classifiers import (
    BOOSTED_TREES,
    Candidate,
    FittedModel,
    fit_candidates,
)
from riskloom.operators.cleaning import FeatureColumns, filter_known_outcomes
from riskloom.operators.features import CategoricalFeature, NumericFeature
from riskloom.operators.metrics import roc_auc
from riskloom.operators.tree_ensemble import NO_CHILD, TreeEnsemble
from riskloom.sources.scratch import create_scratch_folder, working_tables
from riskloom.sources.tables import Table

_SAVED_MODEL_SCHEMA = (
    "model_name string, model_order int, feature_names array<string>, category_labels array<array<string>>,"
    " fill_values array<double>, missing_value double, booster string"
)


def release_model(
    applications: DataFrame,
    reference: TreeEnsemble,
    destination: Table,
    model_name: str,
    model_order: int,
    candidate: Candidate = BOOSTED_TREES,
) -> Row:
    """Train on all labelled rows and overwrite ``destination`` with a single-row saved-models table.

    The new model uses the same feature slots as ``reference``, making it a drop-in replacement. Return
    the training ROC AUC with the class counts and mean score.
    """
    spark = applications.sparkSession
    column_lookup = {column.lower(): column for column in applications.columns}
    columns = FeatureColumns(
        [
            column_lookup[feature.name.lower()]
            for feature in reference.features
            if isinstance(feature, CategoricalFeature)
        ],
        [
            column_lookup[feature.name.lower()]
            for feature in reference.features
            if isinstance(feature, NumericFeature)
        ],
    )
    with working_tables(spark) as checkpoint:
        labelled_df = checkpoint(filter_known_outcomes(applications))
        (model,) = fit_candidates(labelled_df, columns, [candidate])
        model_row = (
            model_name,
            model_order,
            *_to_saved_model_fields(spark, model, reference),
        )
        destination.overwrite(
            spark.createDataFrame([model_row], _SAVED_MODEL_SCHEMA).coalesce(1)
        )
        return roc_auc(model.score(labelled_df)).first()


def _to_saved_model_fields(
    spark: SparkSession, model: FittedModel, reference: TreeEnsemble
) -> tuple:
    """Serialize a model. A feature with no usable values keeps its slot, with no labels or a fill value of zero."""
    names = [feature.name for feature in reference.features]
    slot_by_name = {name.lower(): slot for slot, name in enumerate(names)}
    slots = [slot_by_name[feature.name.lower()] for feature in model.features]
    features = [
        (
            CategoricalFeature(f.name)
            if isinstance(f, CategoricalFeature)
            else NumericFeature(f.name, 0.0)
        )
        for f in reference.features
    ]
    for slot, feature in zip(slots, model.features):
        features[slot] = feature

    # PySpark only exposes a fitted tree's nodes through the saved model files.
    gbt_model = model.stages.stages[-1]
    model_path = f"{create_scratch_folder(spark)}/trees"
    gbt_model.write().save(model_path)
    nodes = sorted(
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes_by_tree = (
        list(tree_nodes) for _, tree_nodes in groupby(nodes, lambda node: node.treeID)
    )
    trees = [
        _to_tree_arrays(tree_nodes, weight, slots)
        for tree_nodes, weight in zip(nodes_by_tree, gbt_model.treeWeights)
    ]
    learner = {
        "objective": {"name": "binary:logistic"},
        "learner_model_param": {"base_score": "0.5", "num_feature": str(len(names))},
        "gradient_booster": {"name": "gbtree", "model": {"trees": trees}},
    }
    labels = [
        list(feature.labels)
        for feature in features
        if isinstance(feature, CategoricalFeature)
    ]
    fill_values = [
        feature.fill for feature in features if isinstance(feature, NumericFeature)
    ]
    return names, labels, fill_values, None, json.dumps({"learner": learner})


def _to_tree_arrays(
    nodes: Sequence[Row], weight: float, slots: Sequence[int]
) -> Mapping[str, list]:
    def to_split_condition(node: Row) -> float:
        """Return the XGBoost leaf value or threshold. MLlib's leaves are half the log-odds, and its splits use ``<=``."""
        if node.leftChild == NO_CHILD:
            return 2 * weight * node.prediction
        return float(
            np.nextafter(
                np.float32(node.split.leftCategoriesOrThreshold[0]), np.float32(np.inf)
            )
        )

    return {
        "left_children": [node.leftChild for node in nodes],
        "right_children": [node.rightChild for node in nodes],
        "split_indices": [
            0 if n.leftChild == NO_CHILD else slots[n.split.featureIndex] for n in nodes
        ],
        "split_conditions": [to_split_condition(node) for node in nodes],
        "default_left": [0] * len(nodes),
    }
