"""Evaluation of the latest logged scores against the outcomes of the training applications."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import metrics
from riskloom.operators.scores import get_latest_scores, join_labels_and_scores
from riskloom.queries.inputs import read_tables
from riskloom.schema import CATEGORIES


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC."""
    return metrics.roc_auc(_load_scored_cases(spark, data_dir)).select(
        "positives", "negatives", "auc"
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC in a single pass using 1,000 score bins."""
    return metrics.approximate_roc_auc(_load_scored_cases(spark, data_dir))


def roc_auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per value of each categorical column, to find segments where scores rank poorly."""
    return metrics.roc_auc_by_segment(_load_scored_cases(spark, data_dir), CATEGORIES)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positive counts and rates at every score threshold, with default as the positive class."""
    return metrics.roc_curve(_load_scored_cases(spark, data_dir))


def band_cutoff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, precision and recall for declining applicants at or above each risk band."""
    return metrics.band_cutoff_metrics(_load_scored_cases(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates by score decile."""
    return metrics.calibration(_load_scored_cases(spark, data_dir))


def _load_scored_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    applications_df, score_log_df = read_tables(
        spark, data_dir, "train_applications", "score_log"
    )
    return join_labels_and_scores(applications_df, get_latest_scores(score_log_df))
