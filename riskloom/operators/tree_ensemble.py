"""Scoring with boosted trees saved in XGBoost's JSON format, without the native library."""

import json
import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from riskloom.functions.sql import extend, literal
from riskloom.operators.features import (
    CategoricalFeature,
    Feature,
    NumericFeature,
    with_feature_inputs,
)
from riskloom.operators.tree_batches import Split, Tree, iter_splits
from riskloom.operators.trees import LEAF_SUM, prune_tree, with_leaf_sum
from riskloom.schema import SCORE

NO_CHILD = -1


@dataclass(frozen=True)
class TreeEnsemble:
    """A boosted tree model with features indexed by slot. Values equal to ``missing_value`` are treated as missing."""

    name: str
    features: Sequence[Feature]
    trees: Sequence[Tree]
    base_margin: float = 0.0
    missing_value: float | None = None

    @classmethod
    def from_saved(cls, row: Mapping[str, Any]) -> "TreeEnsemble":
        """Build a model from one row of a saved-models table. Categorical features occupy the first slots."""
        names = row["feature_names"]
        labels = row["category_labels"]
        fill_values = zip(names[len(labels) :], row["fill_values"], strict=True)
        features = [
            *map(CategoricalFeature, names, labels),
            *(NumericFeature(name, fill) for name, fill in fill_values),
        ]
        return cls.from_booster(
            row["model_name"], features, row["booster"], row["missing_value"]
        )

    @classmethod
    def from_booster(
        cls,
        name: str,
        features: Sequence[Feature],
        booster_json: str,
        missing_value: float | None,
    ) -> "TreeEnsemble":
        """Build a model from a booster's JSON string."""
        learner = json.loads(booster_json)["learner"]
        _check_supported(learner)
        base_score = float(learner["learner_model_param"]["base_score"].strip("[]"))
        trees = [
            _read_tree(tree) for tree in learner["gradient_booster"]["model"]["trees"]
        ]
        return cls(
            name,
            features,
            trees,
            math.log(base_score / (1 - base_score)),
            missing_value,
        )

    def used_values(self) -> dict[int, str]:
        """Return the SQL expression for each slot used in a split, in slot order."""
        return {
            slot: self.features[slot].value
            for slot in sorted({s.slot for s in iter_splits(*self.trees)})
        }

    def value_if_absent(self, slot: int) -> float | None:
        """Return the slot's value when its feature column is absent, or None if it is treated as missing."""
        value = self.features[slot].value_if_absent
        return None if value == self.missing_value else value

    def score(
        self, rows: DataFrame, output: str = SCORE, only: Collection[str] | None = None
    ) -> DataFrame:
        """Add the probability of default to a batch or streaming DataFrame.

        Features are matched to columns case-insensitively. Those without a column, or not listed in
        ``only``, are constant across rows, so their splits are pruned before the Spark plan is built.
        """
        original_cols = set(rows.columns)
        available_cols = {
            name.lower() for name in (original_cols if only is None else only)
        }
        constant_slots = {
            slot: self.value_if_absent(slot)
            for slot, feature in enumerate(self.features)
            if feature.name.lower() not in available_cols
        }
        trees = [prune_tree(tree, constant_slots) for tree in self.trees]
        inputs_df = with_feature_inputs(
            rows,
            [f for slot, f in enumerate(self.features) if slot not in constant_slots],
        )
        leaf_sum_df = with_leaf_sum(
            inputs_df, trees, [f.value for f in self.features], self.missing_value
        )
        scored_df = extend(
            leaf_sum_df,
            {output: f"1 / (1 + exp(-({literal(self.base_margin)} + {LEAF_SUM})))"},
        )
        return scored_df.drop(
            *(name for name in leaf_sum_df.columns if name not in original_cols)
        )


def _check_supported(learner: Mapping[str, Any]) -> None:
    objective = learner.get("objective", {}).get("name", "binary:logistic")
    if objective != "binary:logistic":
        raise ValueError(f"only binary:logistic models can be scored, not {objective}")
    booster = learner["gradient_booster"]
    if booster.get("name", "gbtree") != "gbtree":
        raise ValueError(f"only gbtree boosters can be scored, not {booster['name']}")
    if any(any(tree.get("split_type", ())) for tree in booster["model"]["trees"]):
        raise ValueError("models with categorical splits cannot be scored")


def _read_tree(arrays: Mapping[str, list], node_id: int = 0) -> Tree:
    condition = float(arrays["split_conditions"][node_id])
    if arrays["left_children"][node_id] == NO_CHILD:
        return condition
    return Split(
        slot=arrays["split_indices"][node_id],
        threshold=condition,
        unknown_goes_left=bool(arrays["default_left"][node_id]),
        left=_read_tree(arrays, arrays["left_children"][node_id]),
        right=_read_tree(arrays, arrays["right_children"][node_id]),
    )
