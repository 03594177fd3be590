import math
import random

import numpy as np
import pytest

from riskloom.operators.selection import score_with_models
from riskloom.operators.tree_batches import Split
from riskloom.operators.tree_ensemble import TreeEnsemble
from riskloom.operators.trees import LEAF_SUM, prune_tree, with_leaf_sum
from riskloom.queries.inputs import read_model
from riskloom.schema import MESSAGE_FEATURES
from riskloom.sources.tables import read_table
from tests.support import (
    INF,
    NAN,
    make_booster_stump,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

FEATURE_VALUES = [None, 0.0, -0.0, 1e-60, 0.1, 0.1 - 1e-12, 0.5, -3.0, 7.0, 1e300]


def make_saved_stump(missing_value=0.0, **overrides) -> dict:
    return {
        "model_name": "stump",
        "feature_names": ["KIND", "X"],
        "category_labels": [["a", "b"]],
        "fill_values": [0.25],
        "missing_value": missing_value,
        "booster": make_booster_stump(**overrides),
    }


def predict_leaf_values(model, df) -> list[int]:
    scores = [score for _, score in collect_sorted_rows(model.score(df), "n", "pd_1")]
    return [
        round(math.log(score / (1 - score)) - math.log(0.2 / 0.8)) for score in scores
    ]


def test_zero_is_treated_as_missing_and_null_or_non_finite_values_are_imputed(spark):
    df = table(
        spark,
        "n int, x double",
        enumerate([0.2, 0.5, 0.5 - 1e-12, 0.0, None, NAN, INF]),
    )
    assert predict_leaf_values(TreeEnsemble.from_saved(make_saved_stump()), df) == [
        -1,
        1,
        1,
        1,
        -1,
        -1,
        -1,
    ]
    assert (
        predict_leaf_values(TreeEnsemble.from_saved(make_saved_stump()), df.drop("x"))
        == [-1] * 7
    )


@pytest.mark.parametrize("missing_value, first_label", [(0.0, 1), (None, -1)])
def test_first_category_is_treated_as_missing_when_missing_value_is_zero(
    spark, missing_value, first_label
):
    df = table(spark, "n int, kind string", enumerate(["a", "b", "A", None]))
    model = TreeEnsemble.from_saved(
        make_saved_stump(slot=0, missing_value=missing_value)
    )
    assert predict_leaf_values(model, df) == [first_label, 1, 1, 1]


@pytest.mark.parametrize(
    "change", [{"objective": "reg:squarederror"}, {"split_type": 1}]
)
def test_rejects_unsupported_model_types(change):
    with pytest.raises(ValueError, match="be scored"):
        TreeEnsemble.from_saved(make_saved_stump(**change))


def test_unknown_model_name_raises_lookup_error(spark, data_dir):
    with pytest.raises(LookupError, match="no saved model"):
        read_model(spark, data_dir, "it's not there")


def build_random_tree(rng: random.Random, depth: int, may_stop: bool = True):
    if depth == 0 or may_stop and rng.random() < 0.15:
        return rng.randrange(-64, 64) / 64
    children = (build_random_tree(rng, depth - 1, may_stop) for _ in range(2))
    return Split(
        rng.randrange(3),
        rng.choice([0.0, 0.1, 0.5, -1.0]),
        rng.random() < 0.5,
        *children,
    )


def traverse_tree(node, row, missing_value):
    while isinstance(node, Split):
        value = row[node.slot]
        if value is None or value == missing_value:
            node = node.left if node.unknown_goes_left else node.right
        else:
            is_below_threshold = np.float32(min(value, 1e38)) < np.float32(
                node.threshold
            )
            node = node.left if is_below_threshold else node.right
    return node


@pytest.mark.parametrize("unknown", [0.0, None])
@pytest.mark.parametrize("in_python", [False, True])
def test_sql_and_arrow_leaf_sums_match_reference_traversal(spark, unknown, in_python):
    rng = random.Random(11)
    complete_trees = [
        build_random_tree(rng, depth, may_stop=False) for depth in (0, 7, 8)
    ]
    trees = [*complete_trees, *(build_random_tree(rng, 4) for _ in range(9))]
    rows = [[rng.choice(FEATURE_VALUES) for _ in range(3)] for _ in range(300)]
    df = table(
        spark,
        "n int, a double, b double, c double",
        [(n, *row) for n, row in enumerate(rows)],
    )
    result_df = with_leaf_sum(
        df, trees, ["a", "b", "c"], unknown, 0 if in_python else 10**6
    )
    expected = [
        sum(traverse_tree(tree, row, unknown) for tree in trees) for row in rows
    ]
    assert collect_sorted_rows(result_df, "n", LEAF_SUM) == list(enumerate(expected))
    assert ("Python" in get_physical_plan(result_df)) == in_python


def test_pruning_constant_features_preserves_leaf_values():
    rng = random.Random(12)
    for _ in range(200):
        tree = build_random_tree(rng, 5)
        row = [rng.choice(FEATURE_VALUES[:-1]) for _ in range(3)]
        assert traverse_tree(
            prune_tree(tree, {0: row[0], 2: row[2]}), row, None
        ) == traverse_tree(tree, row, None)


def test_message_scoring_uses_no_python_udfs(spark, data_dir):
    df = read_table(spark, data_dir, "test_applications").select(*MESSAGE_FEATURES)
    assert "Python" not in get_physical_plan(read_model(spark, data_dir).score(df))


def test_score_with_models_supports_many_models(spark):
    models = [TreeEnsemble(f"model {n}", [], [n / 100]) for n in range(70)]
    scores = collect_sorted_rows(score_with_models(spark.range(1), models, []), "pd_1")
    assert [score for (score,) in scores] == pytest.approx(
        1 / (1 + np.exp(-np.arange(70) / 100))
    )
