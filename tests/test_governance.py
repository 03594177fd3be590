"""Tests for explanations, recalibration, backtests and model export against hand-computed results."""

import json
import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from riskloom.operators import binning, explanations
from riskloom.operators.classifiers import BOOSTED_TREES
from riskloom.operators.cleaning import FeatureColumns
from riskloom.operators.features import CategoricalFeature, NumericFeature
from riskloom.operators.history import enrich_with_history, build_feature_blocks
from riskloom.operators.recalibration import recalibrate
from riskloom.operators.tree_batches import Split, iter_splits
from riskloom.operators.tree_ensemble import TreeEnsemble
from riskloom.queries import governance, history
from riskloom.queries.inputs import read_known_outcomes, read_history, read_model
from riskloom.sources.locations import open_model
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    compute_pairwise_auc,
    collect_sorted_rows,
    table,
)

TINY_MODEL = TreeEnsemble(
    "tiny",
    [
        CategoricalFeature("KIND", ["a", "b"]),
        NumericFeature("X", 1.0),
        NumericFeature("Y", 1.0),
        NumericFeature("unused", 0.0),
    ],
    [
        Split(1, 5.0, False, 0.0, 2.0),
        Split(2, 5.0, True, 0.0, 2.0),
        Split(0, 1.5, False, 3.0, 0.0),
        0.5,
    ],
    missing_value=0.0,
)
APPLICATIONS_SCHEMA = "sk_id_curr long, target int, kind string, x double, y double"


def sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))


def compute_expected_feature_vector(model: TreeEnsemble, row: dict) -> list:
    vector = []
    for feature in model.features:
        raw_value = row.get(feature.name.lower())
        if isinstance(feature, CategoricalFeature):
            vector.append([*feature.labels, raw_value].index(raw_value))
        else:
            vector.append(
                raw_value
                if raw_value is not None and math.isfinite(raw_value)
                else feature.fill
            )
    return [
        None if value == model.missing_value else np.float32(value) for value in vector
    ]


def traverse_tree(node, vector, visit=lambda node, goes_left: None) -> float:
    while isinstance(node, Split):
        value = vector[node.slot]
        goes_left = (
            node.unknown_goes_left
            if value is None
            else value < np.float32(node.threshold)
        )
        visit(node, bool(goes_left))
        node = node.left if goes_left else node.right
    return node


@pytest.fixture(scope="module")
def enriched_rows(spark, rough_dir) -> list[dict]:
    return history.enrich_applications(spark, rough_dir).toArrow().to_pylist()


def test_reasons_are_ranked_by_log_odds_decrease(spark):
    rows = [(1, 0, "b", 9.0, 9.0), (2, 0, "a", 0.0, NAN), (3, 0, None, 1.0, 1.0)]
    applications = table(spark, APPLICATIONS_SCHEMA, rows)
    assert_same_rows(
        explanations.explain_scores(
            applications, TINY_MODEL, cutoff=0.6, reasons=2
        ).collect(),
        [
            (1, 1, sigmoid(7.5), "kind", 3.0, sigmoid(4.5)),
            (1, 2, sigmoid(7.5), "x", 2.0, sigmoid(5.5)),
            (2, 1, sigmoid(2.5), "x", 2.0, sigmoid(0.5)),
            (3, 0, sigmoid(0.5), None, None, None),
        ],
    )
    assert collect_sorted_rows(
        explanations.explain_scores(applications, TINY_MODEL), "sk_id_curr"
    ) == [(1,), (1,), (1,), (2,)]


def test_served_model_reasons_match_feature_ablation(spark, rough_dir, enriched_rows):
    model, expected = read_model(spark, rough_dir), []
    baseline = compute_expected_feature_vector(model, {})
    names = [feature.name.lower() for feature in model.features]

    def compute_margin(vector):
        return model.base_margin + sum(
            traverse_tree(tree, vector) for tree in model.trees
        )

    for row in (row for row in enriched_rows if row["dataset"] == "test"):
        vector = compute_expected_feature_vector(model, row)
        if sigmoid(full_margin := compute_margin(vector)) >= 0.4:
            ablations = sorted(
                (compute_margin([*vector[:n], baseline[n], *vector[n + 1 :]]), n)
                for n in range(len(vector))
            )
            expected += [
                (
                    row["sk_id_curr"],
                    rank,
                    sigmoid(full_margin),
                    names[n],
                    full_margin - ablated_margin,
                    sigmoid(ablated_margin),
                )
                for rank, (ablated_margin, n) in enumerate(ablations[:4], 1)
            ]
    assert expected
    assert_same_rows(
        governance.score_reasons(spark, rough_dir, cutoff=0.4).collect(), expected
    )


def test_feature_importance_matches_row_by_row_traversal(
    spark, rough_dir, enriched_rows
):
    model = read_model(spark, rough_dir)
    labels_by_branch = defaultdict(list)
    for row in (row for row in enriched_rows if row["target"] in (0, 1)):
        vector = compute_expected_feature_vector(model, row)
        for tree in model.trees:
            traverse_tree(
                tree,
                vector,
                lambda node, goes_left: labels_by_branch[id(node), goes_left].append(
                    row["target"]
                ),
            )
    splits = Counter()
    cover = Counter()
    gain = defaultdict(float)
    for node in iter_splits(*model.trees):
        left = labels_by_branch[id(node), True]
        right = labels_by_branch[id(node), False]
        splits[node.slot] += 1
        cover[node.slot] += len(left + right)
        gain[node.slot] += (
            (np.mean(left) - np.mean(right)) ** 2
            * len(left)
            * len(right)
            / len(left + right)
            if left and right
            else 0.0
        )

    actual = governance.feature_importance(spark, rough_dir).collect()
    expected = [
        (
            "current",
            n,
            feature.name.lower(),
            splits[n],
            cover[n],
            gain[n],
            gain[n] / sum(gain.values()),
        )
        for n, feature in enumerate(model.features)
    ]
    assert len(actual) == 3 * 170
    assert_same_rows([row for row in actual if row.model_name == "current"], expected)


def test_feature_importance_counts_splits_on_empty_input(spark):
    importance_df = explanations.feature_importance(
        table(spark, APPLICATIONS_SCHEMA, []), [TINY_MODEL]
    )
    assert collect_sorted_rows(
        importance_df, "slot", "splits", "cover", "gain_share"
    ) == [(n, n < 3, 0, None) for n in range(4)]


def test_population_stability_uses_training_bins(spark):
    columns = FeatureColumns(["kind"], ["x"])
    train = table(
        spark,
        "kind string, x double",
        [("a", 1.0), ("a", 1.0), ("b", 2.0), (None, INF)],
    )
    messages = table(
        spark, "kind string, x double", [("a", 0.5), ("A", 1.5), ("c", 2.0), ("c", 2.5)]
    )

    def compute_psi(*bin_shares):
        return sum((q - p) * math.log(q / p) for p, q in bin_shares)

    assert_same_rows(
        binning.population_stability(train, messages, columns).collect(),
        [
            (
                "kind",
                4,
                4,
                1,
                0,
                4,
                compute_psi((0.5, 0.25), (0.25, 1e-4), (0.25, 1e-4), (1e-4, 0.75)),
            ),
            (
                "x",
                4,
                4,
                1,
                0,
                4,
                compute_psi((0.5, 0.25), (0.25, 0.5), (1e-4, 0.25), (0.25, 1e-4)),
            ),
        ],
    )
    empty_train_report = binning.population_stability(train.limit(0), messages, columns)
    assert collect_sorted_rows(empty_train_report) == [
        (name, 0, 4, 0, 0, 1, None) for name in ("kind", "x")
    ]


def test_information_value_requires_both_classes(spark):
    labelled_df = table(
        spark, APPLICATIONS_SCHEMA, [(1, 0, "a", 1e300, 0.0), (2, 0, None, 0.1, 0.0)]
    )
    assert collect_sorted_rows(
        binning.information_values(labelled_df, FeatureColumns(["kind"], ["x"]))
    ) == [
        ("kind", -1, None, None, 0, 1, None, None),
        ("kind", 0, "a", None, 0, 1, None, None),
        ("x", -1, None, None, 0, 1, None, None),
        ("x", 0, None, float(np.float32(0.1)), 0, 1, None, None),
    ]


def test_recalibration_matches_isotonic_regression(spark, many_tasks):
    rng = np.random.default_rng(1)
    scores = rng.integers(1, 60, 1500) / 64
    labels = (rng.random(1500) < scores**2).astype(int)
    unique_scores = np.unique(scores)
    means = np.array(
        [
            [
                labels[(scores >= min(a, b)) & (scores <= max(a, b))].mean()
                for b in unique_scores
            ]
            for a in unique_scores
        ]
    )
    fitted = [means[: n + 1, n:].min(axis=1).max() for n in range(len(unique_scores))]

    test_scores = np.arange(-2, 135) / 128
    labelled_df = table(spark, "pd_1 double, target int", zip(scores, labels))
    calibrated_df = recalibrate(
        table(spark, "pd_1 double", zip(test_scores)), labelled_df
    )
    assert_same_rows(
        collect_sorted_rows(calibrated_df, "pd_1", "calibrated_pd_1"),
        zip(test_scores, np.interp(test_scores, unique_scores, fitted)),
    )
    assert collect_sorted_rows(
        recalibrate(table(spark, "pd_1 double", [(0.5,)]), labelled_df.limit(0))
    ) == [(0.5, None, None)]


def test_recalibrated_scores_sum_to_default_count(spark, rough_dir):
    labelled_df = governance.recalibrate_scores(spark, rough_dir).join(
        read_known_outcomes(spark, rough_dir), "sk_id_curr"
    )
    calibrated_sum, default_count = labelled_df.selectExpr(
        "sum(calibrated_pd_1)", "sum(target)"
    ).first()
    assert calibrated_sum == pytest.approx(default_count)


def test_exported_model_reproduces_training_metrics_after_reload(
    spark, rough_dir, tmp_path
):
    destination = f"{tmp_path}/released.parquet"
    classifier = BOOSTED_TREES.but(maxIter=6)
    (row,) = governance.export_tree_ensemble(
        spark, rough_dir, destination, classifier
    ).collect()
    served_model, exported_model = read_model(spark, rough_dir), open_model(
        spark, f"{destination}#retrained"
    )
    assert json.loads(row.feature_names) == [
        feature.name for feature in served_model.features
    ]
    assert (
        row.model_order == 4
        and len(exported_model.trees) == 6
        and max(exported_model.used_values()) >= 52
    )

    labelled_df = enrich_with_history(
        read_known_outcomes(spark, rough_dir),
        build_feature_blocks(read_history(spark, rough_dir)),
    )
    labels, scores = zip(
        *collect_sorted_rows(exported_model.score(labelled_df), "target", "pd_1")
    )
    assert row[-3:] == pytest.approx(
        (len(scores), compute_pairwise_auc(labels, scores), np.mean(scores)), abs=1e-4
    )
