import math
from collections import Counter

import pytest

from riskloom.operators import splits
from riskloom.queries import preparation
from riskloom.sources.scratch import materialize
from tests.support import collect_sorted_rows, table

CLASS_SIZES = {0: 1003, 1: 77, 2: 1, 3: 2, 4: 3}


@pytest.fixture(scope="module")
def labelled(spark):
    labels = Counter(CLASS_SIZES).elements()
    return materialize(table(spark, "sk_id_curr long, target int", enumerate(labels)))


@pytest.mark.parametrize(
    "divide", [splits.random_split, splits.stratified_split, splits.stratified_folds]
)
def test_split_is_independent_of_row_order_and_partitioning(labelled, divide):
    shuffled_df = labelled.repartition(5).sortWithinPartitions(
        "sk_id_curr", ascending=False
    )
    assert collect_sorted_rows(divide(labelled)) == collect_sorted_rows(
        divide(shuffled_df)
    )


def test_stratified_split_is_exact_per_class_without_shuffle(labelled, many_tasks):
    split_df = splits.stratified_split(labelled)
    counts = Counter(collect_sorted_rows(split_df, "target", "split"))
    assert all(
        abs(counts[label, "validation"] - 0.2 * size) < 1
        for label, size in CLASS_SIZES.items()
    )
    partition_exprs = "sk_id_curr", "spark_partition_id()"
    assert collect_sorted_rows(
        split_df.selectExpr(*partition_exprs)
    ) == collect_sorted_rows(labelled.selectExpr(*partition_exprs))


@pytest.mark.parametrize("folds", [3, 5])
def test_folds_differ_by_at_most_one_row(labelled, folds):
    counts = Counter(
        collect_sorted_rows(splits.stratified_folds(labelled, folds), "target", "fold")
    )
    for label, size in CLASS_SIZES.items():
        fold_sizes = [counts[label, fold] for fold in range(folds)]
        assert sum(fold_sizes) == size and max(fold_sizes) - min(fold_sizes) <= 1


@pytest.mark.parametrize(
    "query", [preparation.train_validation_split, preparation.stratified_split]
)
def test_holds_out_20_percent_of_each_class_and_of_low_ids(spark, rough_dir, query):
    rows = collect_sorted_rows(query(spark, rough_dir))
    rows_by_class = [[row for row in rows if row[1] == label] for label in (0, 1)]
    assert sum(map(len, rows_by_class)) == len(rows)
    for group in (rows, rows[: len(rows) // 2], *rows_by_class):
        validation_count = sum(split == "validation" for *_, split in group)
        assert (
            abs(validation_count - 0.2 * len(group)) <= 1.6 * math.sqrt(len(group)) + 1
        )


def test_sample_tables_split_into_three_balanced_folds(spark, rough_dir):
    counts = Counter(
        collect_sorted_rows(
            preparation.stratified_folds(spark, rough_dir), "target", "fold"
        )
    )
    for label in (0, 1):
        fold_sizes = [counts[label, fold] for fold in range(3)]
        assert 0 < max(fold_sizes) <= min(fold_sizes) + 1


def test_balanced_weights(spark):
    df = table(spark, "sk_id_curr long, target int", enumerate([0, 0, 0, 1]))
    assert collect_sorted_rows(splits.with_balanced_weights(df), "weight") == [
        (2 / 3,)
    ] * 3 + [(2.0,)]


def test_split_and_weights_support_thousands_of_classes(spark):
    df = spark.range(15_000).selectExpr("id AS sk_id_curr", "int(id % 3000) AS target")
    split_df = splits.with_balanced_weights(splits.stratified_split(df))
    assert collect_sorted_rows(
        split_df.filter("split = 'validation'"), "target", "weight"
    ) == [(n, 1.0) for n in range(3000)]


@pytest.mark.parametrize(
    "divide", [splits.stratified_folds, splits.with_balanced_weights]
)
def test_empty_input_returns_empty_output(labelled, divide):
    assert divide(labelled.limit(0)).isEmpty()
