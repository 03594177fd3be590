"""Queries that score tables with the saved boosted-tree models."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.bands import get_band_field
from riskloom.functions.sql import extend, project
from riskloom.operators import diagnostics
from riskloom.operators.history import (
    enrich_with_history,
    build_feature_blocks,
    feature_names,
)
from riskloom.operators.messages import IS_SCORABLE, decode_applications
from riskloom.operators.scores import with_risk_bands
from riskloom.operators.selection import rank_models, score_with_models
from riskloom.plans.book import score_portfolio
from riskloom.plans.serving import get_latest_applications, rescore
from riskloom.queries.inputs import (
    read_known_outcomes,
    read_portfolio,
    read_history,
    read_messages,
    read_model,
    score_tables,
)
from riskloom.schema import ID, SCORE
from riskloom.sources.models import SERVED_MODEL, load_saved_models
from riskloom.sources.score_stores import ScoreStore
from riskloom.sources.scratch import materialize, create_scratch_folder
from riskloom.sources.tables import read_table
from riskloom.streaming.scoring import ARRIVAL_TIME_COLUMN


def score_tree_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new applications with each saved model, without credit history features."""
    models = [
        model
        for model, _ in load_saved_models(read_table(spark, data_dir, "saved_models"))
    ]
    return score_with_models(
        read_table(spark, data_dir, "test_applications"), models, [ID]
    )


def assess_new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new application's default probability, risk band and advice using full history."""
    applications = read_table(spark, data_dir, "test_applications")
    enriched = enrich_with_history(
        applications, build_feature_blocks(read_history(spark, data_dir))
    )
    return with_risk_bands(read_model(spark, data_dir).score(enriched), [ID])


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the portfolio using full history, overwrite the score tables and read them back."""
    tables = score_tables(create_scratch_folder(spark))
    portfolio = read_portfolio(spark, data_dir, spread=True)
    history = read_history(spark, data_dir)
    score_portfolio(portfolio, read_model(spark, data_dir), tables, history)
    return tables.read(spark).stacked()


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved models by ROC AUC on labelled applications and flag the best for serving."""
    models, model_orders = zip(
        *load_saved_models(read_table(spark, data_dir, "saved_models"))
    )
    labelled = read_known_outcomes(spark, data_dir)
    return rank_models(
        enrich_with_history(
            labelled, build_feature_blocks(read_history(spark, data_dir))
        ),
        models,
        model_orders,
    )


def serving_score_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew in scores and bands: 17 message features versus all 170."""
    applications = read_table(spark, data_dir, "test_applications")
    enriched = enrich_with_history(
        applications, build_feature_blocks(read_history(spark, data_dir))
    )
    return diagnostics.training_serving_skew(enriched, read_model(spark, data_dir))


def history_block_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the contribution of each credit history source by ablating its feature block."""
    labelled = read_known_outcomes(spark, data_dir)
    blocks = build_feature_blocks(read_history(spark, data_dir))
    features_by_block = {
        prefix: feature_names(block) for prefix, block in blocks.items()
    }
    return diagnostics.feature_block_ablation(
        enrich_with_history(labelled, blocks),
        read_model(spark, data_dir),
        features_by_block,
    )


def message_fallback_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each message feature is missing or has a value unseen by the served model."""
    events = decode_applications(read_messages(spark, data_dir), keep=[]).filter(
        IS_SCORABLE
    )
    return diagnostics.fallback_profile(events, read_model(spark, data_dir))


def rescore_after_model_swap(
    spark: SparkSession, data_dir: str, new_model: str = "candidate"
) -> DataFrame:
    """Return each applicant's stored score and band before and after switching to ``new_model``."""
    store = ScoreStore(create_scratch_folder(spark))
    applications = materialize(get_latest_applications(read_messages(spark, data_dir)))

    def rescore_with_model(model_name: str, score_column: str) -> DataFrame:
        rescore(
            applications,
            read_model(spark, data_dir, model_name),
            store,
            ARRIVAL_TIME_COLUMN,
        )
        return project(store.read(spark), [ID], {score_column: SCORE})

    old_column = f"old_{SCORE}"
    new_column = f"new_{SCORE}"
    joined = rescore_with_model(SERVED_MODEL, old_column).join(
        rescore_with_model(new_model, new_column), ID
    )
    return extend(
        joined,
        {
            "old_band": get_band_field(old_column),
            "new_band": get_band_field(new_column),
        },
    )
