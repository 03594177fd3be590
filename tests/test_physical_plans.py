"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from riskloom.operators.classifiers import prepare_training_data
from riskloom.operators.cleaning import APPLICATION_FEATURES
from riskloom.operators.history import history_features
from riskloom.operators.requests import check_requests, get_applicant_records
from riskloom.plans.serving import look_up_scores
from riskloom.queries import (
    evaluation,
    features,
    history,
    intake,
    preparation,
    saved_models,
    scores,
)
from riskloom.queries.inputs import (
    read_known_outcomes,
    read_history,
    read_messages,
    read_model,
)
from riskloom.runtime import session_settings
from riskloom.schema import LOG_ORDER
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.score_stores import CellExport, ScoreStore
from riskloom.sources.scratch import get_shared_folder
from riskloom.sources.tables import ParquetTable, read_table, table_path
from tests.support import get_physical_plan, count_shuffled_rows

# The JVM does not JIT-compile methods whose bytecode exceeds this size in bytes.
JIT_METHOD_SIZE_LIMIT = 8000


def test_roc_auc_uses_column_pruning_and_predicate_pushdown(spark, data_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(evaluation.roc_auc(spark, data_dir))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "sk_id_curr:bigint,target:int",
        "log_seq:bigint,sk_id_curr:bigint,pd_1:double",
    }
    assert "In(target, [0,1])" in plan and "partial_max_by" in plan


def test_history_join_shuffles_only_applications(spark, data_dir, many_tasks):
    plan = get_physical_plan(history.enrich_applications(spark, data_dir))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(sk_id_curr#\d+L, \d+\)", plan))
        == 6 + 1
    )


@pytest.mark.parametrize(
    "query",
    [
        evaluation.roc_auc_by_segment,
        evaluation.roc_curve,
        history.history_coverage,
        preparation.balanced_class_weights,
        saved_models.history_block_value,
        saved_models.select_best_model,
        scores.risk_band_migration,
    ],
)
def test_plans_avoid_cross_joins_and_row_wise_python_udfs(
    spark, data_dir, many_tasks, query
):
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython",
        get_physical_plan(query(spark, data_dir)),
    )


@pytest.mark.parametrize(
    "build",
    [
        preparation.clean_training_table,
        features.tree_feature_vectors,
        intake.fill_absent_columns,
        lambda spark, folder: check_requests(read_messages(spark, folder)),
        lambda spark, folder: read_model(spark, folder).score(
            intake.decode_applications(spark, folder)
        ),
    ],
    ids=["cleaning", "vectors", "stand-ins", "validation", "scoring"],
)
def test_wide_projection_codegen_stays_within_jit_limit(spark, data_dir, build, capsys):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        build(spark, data_dir).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert sizes and all(0 < int(size) <= JIT_METHOD_SIZE_LIMIT for size in sizes)


def test_history_features_use_one_scan_per_source_plus_loan_owner_lookup(
    spark, data_dir
):
    assert (
        get_physical_plan(history_features(read_history(spark, data_dir))).count(
            "FileScan"
        )
        == 7
    )


@pytest.fixture(scope="module")
def large_store(spark, tmp_path_factory):
    """Create a store of two million applicants in two directories to force a merge on read."""
    store = ScoreStore(str(tmp_path_factory.mktemp("store")), LOG_ORDER)
    for size in (2_000_000, 10):
        df = spark.range(size).selectExpr(
            "id AS sk_id_curr", "0.5D AS pd_1", "NULL AS ts", "1 AS log_seq"
        )
        KeyedTable(store.path, store.schema, store.keys).upsert(df)
    return store


@pytest.mark.parametrize("batch_rows", [1000, 1001])
def test_read_keys_merges_only_requested_keys(spark, large_store, batch_rows):
    result = large_store.read_keys(
        spark.range(batch_rows).toDF("sk_id_curr"), batch_rows
    )
    assert ("PushedFilters: [In(" in get_physical_plan(result)) == (batch_rows == 1000)
    assert (
        result.count() == batch_rows and count_shuffled_rows(result) <= batch_rows + 10
    )


def test_large_batch_merge_is_distributed_across_partitions(
    spark, large_store, many_tasks
):
    result = large_store.read_keys(spark.range(1_000_001).toDF("sk_id_curr"), 1_000_001)
    partition_ids_df = result.selectExpr("spark_partition_id() AS task")
    partition_sizes = [
        row_count for _, row_count in partition_ids_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 1_000_001 and max(partition_sizes) < 200_000


def test_lookups_and_intake_filter_keys_before_merging(spark, data_dir, large_store):
    sample_df = (
        read_table(spark, data_dir, "test_applications").orderBy("sk_id_curr").limit(3)
    )
    cell_export = CellExport(ParquetTable(table_path(data_dir, "score_cells")))
    records = get_applicant_records(
        [read_table(spark, data_dir, "train_applications")], sample_df, 1001
    )
    for df in (
        look_up_scores(spark, large_store, sample_df),
        look_up_scores(spark, cell_export, sample_df),
        records,
    ):
        assert count_shuffled_rows(df) < 50


def test_training_data_is_checkpointed_in_shared_folder(spark, data_dir):
    training_df = prepare_training_data(
        read_known_outcomes(spark, data_dir), APPLICATION_FEATURES
    )
    checkpoint_path = (
        training_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    assert get_shared_folder(spark) in checkpoint_path
