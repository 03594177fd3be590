"""Tree ensemble explainability: per-applicant reason codes and global feature importance."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.bands import RISK_BANDS
from riskloom.functions.sql import aggregate, array, literal, project
from riskloom.operators.features import with_feature_inputs
from riskloom.operators.tree_batches import (
    Slots,
    Split,
    Tree,
    predict_leaf_indices,
    predict_leaf_values,
    apply_to_slots,
    iter_splits,
)
from riskloom.operators.tree_ensemble import TreeEnsemble
from riskloom.runtime import map_concurrently, persisted
from riskloom.schema import ID, LABEL, SCORE

DECLINE_THRESHOLD = RISK_BANDS[-1].floor

# Smaller contributions are rounding error and are not reported as reasons.
_MIN_CONTRIBUTION = 1e-9


def explain_scores(
    applications: DataFrame,
    model: TreeEnsemble,
    cutoff: float = DECLINE_THRESHOLD,
    reasons: int = 4,
) -> DataFrame:
    """Return the features that raise the score most for each application scoring at least ``cutoff``.

    ``contribution`` is the decrease in log-odds when only that feature is missing, and ``pd_without`` is
    the resulting score. Ties go to the lower slot. Applications with no reasons get one row with rank 0.
    """
    trees = model.trees
    slot_exprs = model.used_values()
    fallback_values = {
        slot: np.float32(model.value_if_absent(slot)) for slot in slot_exprs
    }

    def compute_contributions(slots: Slots) -> list[np.ndarray]:
        """Return the leaf sum, then each slot's contribution, re-evaluating only trees that split on it."""
        leaf_sum = 0.0
        contributions = dict.fromkeys(fallback_values, 0.0)
        for tree in trees:
            leaf_values = predict_leaf_values(tree, slots)
            leaf_sum += leaf_values
            for slot in {split.slot for split in iter_splits(tree)}:
                contributions[slot] += leaf_values - predict_leaf_values(
                    tree, {**slots, slot: fallback_values[slot]}
                )
        return [leaf_sum, *contributions.values()]

    declined_df = with_feature_inputs(
        model.score(applications).filter(f"{SCORE} >= {literal(cutoff)}"),
        model.features,
    )
    contributions_df = declined_df.select(
        ID,
        SCORE,
        apply_to_slots(compute_contributions, slot_exprs, model.missing_value).alias(
            "walk"
        ),
    )
    changes_expr = f"transform(slice(walk, 2, {len(slot_exprs)}), (fall, place) -> struct(-fall AS change, place))"
    reasons_expr = (
        f"filter({changes_expr}, own -> own.change < {literal(-_MIN_CONTRIBUTION)})"
    )
    names_expr = array(
        literal(model.features[slot].name.lower()) for slot in slot_exprs
    )
    top_reasons_expr = f"posexplode_outer(slice(array_sort({reasons_expr}), 1, {reasons})) AS (position, reason)"
    output_exprs = {
        "reason_rank": "coalesce(position + 1, 0)",
        SCORE: SCORE,
        "feature": f"CAST(get({names_expr}, reason.place) AS string)",
        "contribution": "-reason.change",
        "pd_without": f"1 / (1 + exp(-({literal(model.base_margin)} + walk[0] + reason.change)))",
    }
    return project(
        contributions_df.selectExpr("*", top_reasons_expr), [ID], output_exprs
    )


def feature_importance(
    labelled_df: DataFrame, models: Sequence[TreeEnsemble]
) -> DataFrame:
    """Compute ``splits``, ``cover`` (rows reaching those splits) and ``gain`` per model and slot.

    Gain is a split's reduction in the label's squared error. Spark counts rows and defaults per leaf.
    Those counts are bounded by the model size and are rolled up to internal nodes on the driver.
    """
    spark = labelled_df.sparkSession
    with persisted(labelled_df):
        tables = map_concurrently(
            spark, lambda model: _compute_model_importance(labelled_df, model), models
        )
    return spark.createDataFrame(pa.concat_tables(tables))


def _compute_model_importance(labelled_df: DataFrame, model: TreeEnsemble) -> pa.Table:
    trees = model.trees
    num_features = len(model.features)
    leaf_indices = apply_to_slots(
        lambda slots: [predict_leaf_indices(tree, slots) for tree in trees],
        model.used_values(),
        model.missing_value,
    )
    leaves_df = with_feature_inputs(labelled_df, model.features).select(
        LABEL, leaf_indices.cast("array<int>").alias("leaves")
    )
    exploded_df = leaves_df.selectExpr(
        LABEL, "posexplode_outer(leaves) AS (tree, leaf)"
    )
    leaf_counts_df = aggregate(
        exploded_df,
        ["tree", "leaf"],
        {"rows": "count(*)", "defaults": f"count_if({LABEL} = 1)"},
    )
    counts_by_tree: list[dict[int, tuple[int, int]]] = [{} for _ in trees]
    for tree, leaf, *counts in leaf_counts_df.filter("tree IS NOT NULL").collect():
        counts_by_tree[tree][leaf] = counts

    splits = np.zeros(num_features, np.int64)
    cover = np.zeros(num_features, np.int64)
    gain = np.zeros(num_features)

    def accumulate_importance(
        node: Tree, first_leaf: int, counts: Mapping[int, tuple[int, int]]
    ) -> tuple[int, int, int]:
        """Accumulate a subtree's split statistics and return its leaf, row and default counts."""
        if not isinstance(node, Split):
            return 1, *counts.get(first_leaf, (0, 0))
        left_leaves, left_rows, left_defaults = accumulate_importance(
            node.left, first_leaf, counts
        )
        right_leaves, right_rows, right_defaults = accumulate_importance(
            node.right, first_leaf + left_leaves, counts
        )
        splits[node.slot] += 1
        cover[node.slot] += left_rows + right_rows
        if left_rows and right_rows:
            default_rate_diff = left_defaults / left_rows - right_defaults / right_rows
            gain[node.slot] += (
                default_rate_diff**2 * left_rows * right_rows / (left_rows + right_rows)
            )
        return (
            left_leaves + right_leaves,
            left_rows + right_rows,
            left_defaults + right_defaults,
        )

    for tree, counts in zip(trees, counts_by_tree):
        accumulate_importance(tree, 0, counts)
    return pa.table(
        {
            "model_name": [model.name] * num_features,
            "slot": np.arange(num_features, dtype=np.int32),
            "feature": [feature.name.lower() for feature in model.features],
            "splits": splits,
            "cover": cover,
            "gain": gain,
            "gain_share": (
                gain / gain.sum()
                if gain.any()
                else pa.nulls(num_features, pa.float64())
            ),
        }
    )
