"""Test training with holdout metrics and invariants, since fitted models have no fixed expected scores.

Each classifier is fitted once at full size. The jobs that use them are tested with smaller models.
"""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkContext
from riskloom.operators.classifiers import (
    BOOSTED_TREES,
    LOGISTIC,
    RANDOM_FOREST,
    fit_candidates,
)
from riskloom.operators.cleaning import APPLICATION_FEATURES, FeatureColumns
from riskloom.operators.splits import stratified_split
from riskloom.queries import history_sql, inputs_sql, preparation, training
from riskloom.queries.inputs import read_portfolio
from riskloom.runtime import session_settings
from riskloom.sources.models import ModelFolder
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    compute_pairwise_auc,
    collect_sorted_rows,
)

SMALL_CANDIDATES = (
    LOGISTIC.but(maxIter=20),
    RANDOM_FOREST.but(numTrees=20, maxDepth=5),
    BOOSTED_TREES.but(maxIter=5),
)
MINIMAL_FEATURE_COLUMNS = FeatureColumns(["kind"], ["x"])


@pytest.fixture(scope="module")
def random_sides(spark, rough_dir):
    return collect_sorted_rows(preparation.train_validation_split(spark, rough_dir))


@pytest.fixture(scope="module")
def large_dir(data_dir):
    """Return the path to the sample dataset with over 20,000 labelled applications."""
    return str(Path(data_dir).with_name("sf0.1"))


@pytest.fixture
def saved(monkeypatch):
    """Capture the models passed to ModelFolder.save instead of writing them."""
    models = []
    monkeypatch.setattr(ModelFolder, "save", lambda folder, model: models.append(model))
    return models


def make_training_df(spark, label: str = "int(id % 10 + id % 7 > 11)"):
    return spark.range(600).selectExpr(
        "id AS sk_id_curr",
        f"{label} AS target",
        "string(id % 7) AS kind",
        "double(id % 10) AS x",
    )


def check_splits_and_compute_auc(rows, expected_splits) -> float:
    """Assert that every labelled row is scored in its expected split and return the validation AUC."""
    assert all(0 <= row.pd_1 <= 1 for row in rows)
    assert (
        sorted((row.sk_id_curr, row.target, row.split) for row in rows if row.split)
        == expected_splits
    )
    return compute_pairwise_auc(
        *zip(*((row.target, row.pd_1) for row in rows if row.split == "validation"))
    )


def assert_scores_new_applications(spark, data_dir, rows):
    applicant_ids = collect_sorted_rows(
        read_portfolio(spark, data_dir).test, "sk_id_curr"
    )
    expected = [(applicant_id, None, None) for (applicant_id,) in applicant_ids]
    assert_same_rows(
        [(r.sk_id_curr, r.target, r.split) for r in rows if r.dataset == "test"],
        expected,
    )


@pytest.mark.parametrize(
    "query",
    [
        training.train_logistic,
        training.train_random_forest,
        training.train_boosted_trees,
    ],
)
def test_each_classifier_exceeds_minimum_validation_auc(
    spark, rough_dir, random_sides, query
):
    rows = query(spark, rough_dir).collect()
    assert check_splits_and_compute_auc(rows, random_sides) > 0.65
    if query is training.train_logistic:
        assert (
            abs(np.mean([row.pd_1 - row.target for row in rows if row.split == "fit"]))
            < 0.01
        )


def test_tree_models_are_independent_of_parallelism(spark, monkeypatch):
    train_df = spark.range(9000).selectExpr(
        "id AS sk_id_curr",
        "int(pmod(hash(id), 20) < id % 9) AS target",
        "string(id % 7) AS kind",
        "id % 9 AS x",
    )
    scores = []
    for parallelism in (2, 7):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(parallelism)}
        ):
            models = fit_candidates(
                train_df.repartition(parallelism),
                MINIMAL_FEATURE_COLUMNS,
                SMALL_CANDIDATES[1:],
            )
        scores.append(
            [
                collect_sorted_rows(
                    model.score(train_df.limit(63)), "sk_id_curr", "pd_1"
                )
                for model in models
            ]
        )
    np.testing.assert_allclose(*scores, rtol=0, atol=1e-12)


def test_training_without_positive_labels_produces_scores(spark):
    train_df = make_training_df(spark, label="0")
    for model in fit_candidates(train_df, MINIMAL_FEATURE_COLUMNS, SMALL_CANDIDATES):
        assert all(
            0 <= score < 0.5
            for (score,) in collect_sorted_rows(model.score(train_df), "pd_1")
        )


def test_training_rejects_empty_input(spark):
    with pytest.raises(ValueError, match="no labelled rows"):
        fit_candidates(
            make_training_df(spark).limit(0), MINIMAL_FEATURE_COLUMNS, [LOGISTIC]
        )


def test_compare_models_marks_highest_auc_as_best(spark, rough_dir, random_sides):
    rows = training.compare_models(spark, rough_dir, SMALL_CANDIDATES).collect()
    expected_counts = len(random_sides), sum(
        split == "validation" for *_, split in random_sides
    )
    assert sorted(row[:4] for row in rows) == [
        ("boosted_trees", 3, *expected_counts),
        ("logistic", 1, *expected_counts),
        ("random_forest", 2, *expected_counts),
    ]
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.validation_auc)
    ]


def test_training_job_stores_best_model_scores(spark, rough_dir, random_sides):
    rows = training.train_select_and_score(spark, rough_dir, SMALL_CANDIDATES).collect()
    ((_, reported_auc),) = {(row.model_name, row.validation_auc) for row in rows}
    assert (
        0.65
        < check_splits_and_compute_auc(rows, random_sides)
        == pytest.approx(reported_auc)
    )
    assert_scores_new_applications(spark, rough_dir, rows)


def test_train_with_history_scores_applicants_with_no_history(
    spark, rough_dir, random_sides
):
    result_df = training.train_with_history(spark, rough_dir, SMALL_CANDIDATES[2])
    assert check_splits_and_compute_auc(result_df.collect(), random_sides) > 0.6
    enriched = connect_duckdb(rough_dir).sql(history_sql.ENRICHED_APPLICATIONS)
    expected = enriched.filter("dataset = 'test' OR target IS NOT NULL")
    columns = ("dataset", "sk_id_curr", "history_blocks")
    assert_same_rows(
        collect_sorted_rows(result_df, *columns), expected.select(*columns).fetchall()
    )


def test_model_uses_history_features(spark, large_dir, saved):
    scores_df = training.train_with_history(
        spark, large_dir, BOOSTED_TREES.but(maxIter=20, stepSize=0.2)
    )
    (model,) = saved
    assert len(model.features) == 170
    assert model.stages.stages[-1].featureImportances.toArray()[52:].sum() > 0.1
    assert (
        compute_pairwise_auc(
            *zip(
                *collect_sorted_rows(
                    scores_df.where("split = 'validation'"), "target", "pd_1"
                )
            )
        )
        >= 0.77
    )


def test_model_save_and_load_preserves_scores_on_raw_rows(spark, rough_dir):
    ratings_df = read_portfolio(spark, rough_dir).test.select(
        "sk_id_curr", "ext_source_2"
    )
    round_trip_df = training.model_save_load(spark, rough_dir, SMALL_CANDIDATES)
    scores_pdf = round_trip_df.join(ratings_df, "sk_id_curr").toPandas()
    assert (
        len(scores_pdf) == 3 * ratings_df.count()
        and scores_pdf.pd_after.between(0, 1).all()
    )
    np.testing.assert_allclose(
        scores_pdf.pd_after, scores_pdf.pd_before, rtol=0, atol=1e-12
    )
    for _, group in scores_pdf.groupby("model_name"):
        assert (
            group.pd_after[group.ext_source_2 < 0.3].mean()
            > group.pd_after[group.ext_source_2 > 0.7].mean()
        )


def test_saved_forest_caches_node_ids_and_matches_uncached_forest(spark, tmp_path):
    train_df = make_training_df(spark, "int(pmod(hash(id), 20) < id % 10)")
    model_folder = ModelFolder(str(tmp_path))
    forest = RANDOM_FOREST.but(numTrees=5)
    candidates = [forest, replace(forest.but(cacheNodeIds=False), name="from_the_root")]
    fit_candidates(train_df, MINIMAL_FEATURE_COLUMNS, candidates, model_folder.save)
    cached_forest, uncached_forest = (
        model_folder.load(candidate.name).stages.stages[-1] for candidate in candidates
    )
    assert cached_forest.getCacheNodeIds()
    assert (
        cached_forest.toDebugString.splitlines()[1:]
        == uncached_forest.toDebugString.splitlines()[1:]
    )


def test_streaming_scores_match_batch_scores_for_selected_model(spark, rough_dir):
    rows = training.train_then_score_stream(
        spark, rough_dir, SMALL_CANDIDATES
    ).collect()
    scorable = (
        connect_duckdb(rough_dir)
        .sql(inputs_sql.SCORABLE)
        .select("msg_partition, msg_offset, sk_id_curr")
    )
    assert_same_rows([row[:3] for row in rows], scorable.fetchall())
    assert all(abs(row.pd_1 - row.batch_pd_1) < 1e-12 for row in rows)
    assert len({row.pd_1 for row in rows}) > 10
