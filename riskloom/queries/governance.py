"""Queries for model explainability, monitoring, backtesting and release."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import literal, project
from riskloom.operators import binning, explanations
from riskloom.operators.classifiers import BOOSTED_TREES, Candidate
from riskloom.operators.cleaning import APPLICATION_FEATURES, FeatureColumns
from riskloom.operators.history import (
    enrich_with_history,
    build_feature_blocks,
    feature_names,
)
from riskloom.operators.messages import IS_SCORABLE, decode_applications
from riskloom.operators.recalibration import recalibrate
from riskloom.operators.scores import get_latest_scores, join_labels_and_scores
from riskloom.plans.backtest import backtest
from riskloom.plans.release import release_model
from riskloom.queries.inputs import (
    read_known_outcomes,
    read_history,
    read_messages,
    read_model,
    read_tables,
)
from riskloom.schema import CATEGORIES, ID, MESSAGE_FEATURES, NUMERICS, SCORE
from riskloom.sources.models import SERVED_MODEL, load_saved_models
from riskloom.sources.scratch import materialize, create_scratch_folder
from riskloom.sources.tables import ParquetTable, read_table


def score_reasons(
    spark: SparkSession,
    data_dir: str,
    model: str = SERVED_MODEL,
    cutoff: float = explanations.DECLINE_THRESHOLD,
    reasons: int = 4,
) -> DataFrame:
    """Return the features that most increase each declined applicant's score, for adverse-action notices."""
    applications = read_table(spark, data_dir, "test_applications")
    enriched = enrich_with_history(
        applications, build_feature_blocks(read_history(spark, data_dir))
    )
    return explanations.explain_scores(
        enriched, read_model(spark, data_dir, model), cutoff, reasons
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feature importance per saved model and how well each feature's splits separate defaults."""
    models = [
        model
        for model, _ in load_saved_models(read_table(spark, data_dir, "saved_models"))
    ]
    enriched = enrich_with_history(
        read_known_outcomes(spark, data_dir),
        build_feature_blocks(read_history(spark, data_dir)),
    )
    return explanations.feature_importance(enriched, models)


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute information value and per-bin weight of evidence for each of the 170 features."""
    blocks = build_feature_blocks(read_history(spark, data_dir))
    columns = FeatureColumns(CATEGORIES, [*NUMERICS, *feature_names(*blocks.values())])
    return binning.information_values(
        enrich_with_history(read_known_outcomes(spark, data_dir), blocks), columns
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each message feature's population stability index (PSI) against the training data."""
    columns_by_type = (
        [
            name
            for name, feature_type in MESSAGE_FEATURES.items()
            if feature_type == dtype
        ]
        for dtype in ("string", "double")
    )
    events = decode_applications(read_messages(spark, data_dir), keep=[]).filter(
        IS_SCORABLE
    )
    train = read_table(spark, data_dir, "train_applications")
    return binning.population_stability(train, events, FeatureColumns(*columns_by_type))


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each applicant's latest score to the observed default rate and assign a risk band."""
    applications, score_log = read_tables(
        spark, data_dir, "train_applications", "score_log"
    )
    latest_scores = materialize(get_latest_scores(score_log).select(ID, SCORE))
    return recalibrate(
        latest_scores, join_labels_and_scores(applications, latest_scores)
    )


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each quarter's applications with a weighted logistic model trained on prior quarters."""
    applications = read_table(spark, data_dir, "train_applications")
    return backtest(applications, APPLICATION_FEATURES, "logistic", {"c": 1.0})


def export_tree_ensemble(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    candidate: Candidate = BOOSTED_TREES,
) -> DataFrame:
    """Retrain boosted trees on full history, publish them and return the saved model with fit metrics."""
    table = ParquetTable(
        destination or f"{create_scratch_folder(spark)}/models.parquet"
    )
    model_order = (
        read_table(spark, data_dir, "saved_models")
        .selectExpr("max(model_order) + 1")
        .first()[0]
    )
    enriched = enrich_with_history(
        read_known_outcomes(spark, data_dir),
        build_feature_blocks(read_history(spark, data_dir)),
    )
    fit_metrics = release_model(
        enriched,
        read_model(spark, data_dir),
        table,
        "retrained",
        model_order,
        candidate,
    )

    published = table.read(spark)
    model_columns = {
        name: f"to_json({name})" if "array" in dtype else name
        for name, dtype in published.dtypes
    }
    metric_columns = {
        "fit_rows": f"{fit_metrics.positives + fit_metrics.negatives}L",
        "fit_auc": f"CAST({literal(fit_metrics.auc)} AS double)",
        f"fit_mean_{SCORE}": literal(fit_metrics[f"mean_{SCORE}"]),
    }
    return project(published, [], model_columns | metric_columns)
