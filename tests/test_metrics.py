from datetime import timedelta

import numpy as np
import pytest

from riskloom.operators import metrics, portfolio
from riskloom.queries import evaluation, evaluation_sql, scores
from tests.support import (
    BASE_TIMESTAMP,
    connect_duckdb,
    compute_pairwise_auc,
    collect_sorted_rows,
    table,
)


def make_predictions_df(spark, labels, probabilities):
    rows = zip(range(len(labels)), labels, probabilities)
    return table(spark, "sk_id_curr long, target int, pd_1 double", rows)


@pytest.fixture(scope="module")
def tied():
    """Return imbalanced labels and their scores, with about a third tied and the rest in a narrow range."""
    rng = np.random.default_rng(5)
    labels = (rng.random(6000) < 0.03).astype(int)
    probabilities = 0.5 + 1e-9 * rng.normal(labels, 1)
    return labels, np.where(rng.random(6000) < 1 / 3, 0.5, probabilities)


def test_auc_counts_ties_as_half(spark):
    assert (
        metrics.roc_auc(make_predictions_df(spark, [0, 0, 1, 1], [0.1, 0.5, 0.5, 0.9]))
        .first()
        .auc
        == 0.875
    )


def test_partitioned_auc_matches_pairwise_auc(spark, tied, many_tasks):
    exact = metrics.roc_auc(make_predictions_df(spark, *tied)).first().auc
    assert exact == pytest.approx(compute_pairwise_auc(*tied), abs=1e-12)


def test_approximate_auc_is_within_error_bound_on_clustered_scores(spark, tied):
    estimate = (
        metrics.approximate_roc_auc(make_predictions_df(spark, *tied)).first().auc
    )
    assert estimate == pytest.approx(compute_pairwise_auc(*tied), abs=0.0025)


def test_approximate_auc_matches_duckdb_on_sample_tables(spark, rough_dir):
    ((positives, negatives, auc),) = (
        connect_duckdb(rough_dir).sql(evaluation_sql.ROC_AUC).fetchall()
    )
    assert collect_sorted_rows(evaluation.roc_auc_approx(spark, rough_dir)) == [
        (positives, negatives, pytest.approx(auc, abs=0.0025))
    ]


@pytest.mark.parametrize("measure", [metrics.roc_auc, metrics.approximate_roc_auc])
@pytest.mark.parametrize("repaid", [0, 2])
def test_auc_is_null_without_both_classes(spark, measure, repaid):
    result = measure(make_predictions_df(spark, [0] * repaid, [0.3] * repaid))
    assert collect_sorted_rows(result, "positives", "negatives", "auc") == [
        (0, repaid, None)
    ]


def test_roc_curve_area_matches_pairwise_auc(spark, tied, many_tasks):
    points, fpr, tpr = zip(
        *collect_sorted_rows(
            metrics.roc_curve(make_predictions_df(spark, *tied)), "point", "fpr", "tpr"
        )
    )
    assert list(points) == list(range(1, len(set(tied[1])) + 1))
    assert np.trapezoid([0, *tpr], [0, *fpr]) == pytest.approx(
        compute_pairwise_auc(*tied), abs=1e-12
    )


def test_deciles_break_score_ties_by_id(spark, tied, many_tasks):
    labels, probabilities = tied
    deciles = np.split(labels[np.argsort(probabilities, kind="stable")], 10)
    expected = [
        (decile, len(decile_labels), decile_labels.sum())
        for decile, decile_labels in enumerate(deciles, 1)
    ]
    assert (
        collect_sorted_rows(
            metrics.calibration(make_predictions_df(spark, *tied)),
            "decile",
            "cases",
            "defaults",
        )
        == expected
    )


def test_cutoffs_are_reported_for_empty_input(spark):
    report = metrics.band_cutoff_metrics(make_predictions_df(spark, [], []))
    expected = [(cutoff, 0, None) for cutoff in (0.1, 0.4, 0.7)]
    assert (
        collect_sorted_rows(report, "cutoff", "true_positives", "flag_recall")
        == expected
    )


def test_approximate_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    timestamp_expr = (
        f"TIMESTAMP_NTZ '{BASE_TIMESTAMP}' + make_dt_interval(int(id DIV 100000))"
    )
    log_df = spark.range(300_000).selectExpr(
        "id % 170000 AS sk_id_curr", f"{timestamp_expr} AS ts"
    )
    columns = ("score_date", "applicants", "applicants_to_date")
    baseline = collect_sorted_rows(
        portfolio.daily_applicants(log_df.coalesce(1)), *columns
    )
    assert baseline == [
        (
            BASE_TIMESTAMP.date() + timedelta(n),
            pytest.approx(100_000, rel=0.03),
            pytest.approx(total, rel=0.03),
        )
        for n, total in enumerate([100_000, 170_000, 170_000])
    ]
    assert (
        collect_sorted_rows(
            portfolio.daily_applicants(log_df.union(log_df).repartition(7)), *columns
        )
        == baseline
    )


def test_daily_applicants_match_exact_counts_on_sample_tables(spark, rough_dir):
    sql = """
        SELECT ts::DATE, list(sk_id_curr) FROM score_log
        WHERE ts IS NOT NULL AND sk_id_curr IS NOT NULL GROUP BY 1"""
    seen, expected = set(), []
    for day, ids in sorted(connect_duckdb(rough_dir).sql(sql).fetchall()):
        seen.update(ids)
        expected.append((day, len(ids), len(set(ids)), len(seen)))
    assert (
        collect_sorted_rows(scores.daily_distinct_applicants(spark, rough_dir))
        == expected
    )


def test_daily_quantiles_are_within_rank_error_bound(spark, rough_dir):
    sql = """
        SELECT ts::DATE, list(pd_1 ORDER BY pd_1) FROM score_log
        WHERE ts IS NOT NULL AND isfinite(pd_1) GROUP BY 1"""
    scores_by_day = dict(connect_duckdb(rough_dir).sql(sql).fetchall())
    report = collect_sorted_rows(scores.daily_score_quantiles(spark, rough_dir))
    assert [(day, count) for day, count, *_ in report] == sorted(
        (d, len(v)) for d, v in scores_by_day.items()
    )
    for day, count, *quantiles in report:
        for quantile_level, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = np.flatnonzero(np.array(scores_by_day[day]) == value) + 1
            assert np.abs(ranks - quantile_level * count).min() <= 0.001 * count + 1
