"""Queries that train, compare and save classifiers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import (
    extend,
    literal,
    create_literal_table,
    project,
    records,
)
from riskloom.operators.classifiers import (
    BOOSTED_TREES,
    CANDIDATES,
    LOGISTIC,
    RANDOM_FOREST,
    Candidate,
    fit_candidates,
)
from riskloom.operators.cleaning import (
    APPLICATION_FEATURES,
    FeatureColumns,
    filter_known_outcomes,
)
from riskloom.operators.history import BLOCK_COUNT, feature_names, history_features
from riskloom.operators.messages import IS_SCORABLE, decode_applications
from riskloom.operators.splits import IS_FIT, SPLIT, random_split
from riskloom.plans.book import DATASET, Book, score_portfolio
from riskloom.plans.training import compare_candidates, train_and_score
from riskloom.queries.inputs import (
    backfill_runner,
    export_portfolio,
    read_known_outcomes,
    read_portfolio,
    read_history,
    read_messages,
    score_tables,
    read_stored_scores,
    stream_messages,
)
from riskloom.runtime import map_concurrently
from riskloom.schema import CATEGORIES, ID, LABEL, NUMERICS, POSITION, SCORE
from riskloom.sources.models import ModelFolder
from riskloom.sources.score_stores import score_log
from riskloom.sources.scratch import materialize, create_scratch_folder
from riskloom.streaming.delivery import ScoreSinks
from riskloom.streaming.scoring import create_rejected_message_log, start_scoring


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an unregularized logistic regression and score the training and validation sets."""
    return _fit_and_score(spark, data_dir, LOGISTIC)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and score the training and validation sets."""
    return _fit_and_score(spark, data_dir, RANDOM_FOREST)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees and score the training and validation sets."""
    return _fit_and_score(spark, data_dir, BOOSTED_TREES)


def compare_models(
    spark: SparkSession, data_dir: str, candidates: Sequence[Candidate] = CANDIDATES
) -> DataFrame:
    """Train the candidates on the same split and rank them by validation ROC AUC."""
    train = read_known_outcomes(spark, data_dir)
    labelled_count = train.count()
    schema = {
        "model_name": "string",
        "model_order": "int",
        "labelled_rows": "bigint",
        "validation_rows": "bigint",
        "validation_auc": "double",
        "is_best": "boolean",
    }
    rows = [
        (
            result.model_name,
            result.model_order,
            labelled_count,
            result.scored_rows,
            result.auc,
            result.is_best,
        )
        for result in compare_candidates(
            train, APPLICATION_FEATURES, candidates
        ).standings
    ]
    return create_literal_table(spark, schema, rows)


def train_select_and_score(
    spark: SparkSession, data_dir: str, candidates: Sequence[Candidate] = CANDIDATES
) -> DataFrame:
    """Run the batch training job on CSV input and return the best model's stored scores."""
    folder = create_scratch_folder(spark)
    portfolio = Book.from_csv(spark, *export_portfolio(spark, data_dir), multiline=True)
    comparison = train_and_score(
        portfolio, ModelFolder(f"{folder}/models"), score_tables(folder), candidates
    )
    best_model_columns = {
        "model_name": literal(comparison.winner.name),
        "validation_auc": f"CAST({literal(comparison.validation_auc)} AS double)",
    }
    return extend(read_stored_scores(spark, folder, random_split), best_model_columns)


def train_with_history(
    spark: SparkSession, data_dir: str, candidate: Candidate = BOOSTED_TREES
) -> DataFrame:
    """Build all 170 features from the raw tables, train ``candidate`` and return its stored scores."""
    folder = create_scratch_folder(spark)
    history = materialize(history_features(read_history(spark, data_dir)))
    raw_portfolio = read_portfolio(spark, data_dir, spread=True)
    portfolio = Book(
        filter_known_outcomes(raw_portfolio.train), raw_portfolio.test
    ).with_history(history)
    columns = FeatureColumns(
        CATEGORIES, [*NUMERICS, *feature_names(history.drop(BLOCK_COUNT))]
    )
    save_model = ModelFolder(f"{folder}/models").save
    (model,) = fit_candidates(
        random_split(portfolio.train).filter(IS_FIT), columns, [candidate], save_model
    )
    score_portfolio(portfolio, model, score_tables(folder))

    scores = read_stored_scores(spark, folder, random_split)
    return project(
        scores.join(history.select(ID, BLOCK_COUNT), ID, "left"),
        [DATASET, ID, LABEL, SPLIT],
        {BLOCK_COUNT: f"coalesce({BLOCK_COUNT}, 0)", SCORE: SCORE},
    )


def model_save_load(
    spark: SparkSession, data_dir: str, candidates: Sequence[Candidate] = CANDIDATES
) -> DataFrame:
    """Score new applications with each candidate before and after a save/load round trip."""
    portfolio = read_portfolio(spark, data_dir)
    model_store = ModelFolder(create_scratch_folder(spark))
    train = filter_known_outcomes(portfolio.train)
    fitted_models = fit_candidates(
        train, APPLICATION_FEATURES, candidates, model_store.save
    )
    loaded_models = map_concurrently(
        spark, model_store.load, [model.name for model in fitted_models]
    )
    scored = portfolio.test
    for fitted, loaded in zip(fitted_models, loaded_models):
        scored = loaded.score(
            fitted.score(scored, f"{fitted.name}_before"), f"{loaded.name}_after"
        )
    unpivot_expr = records(
        {
            "model_name": literal(m.name),
            "pd_before": f"{m.name}_before",
            "pd_after": f"{m.name}_after",
        }
        for m in fitted_models
    )
    return scored.selectExpr(ID, unpivot_expr).select(
        "model_name", ID, "pd_before", "pd_after"
    )


def train_then_score_stream(
    spark: SparkSession, data_dir: str, candidates: Sequence[Candidate] = CANDIDATES
) -> DataFrame:
    """Train the candidates, score the stream with the best saved model and join its batch scores."""
    folder = create_scratch_folder(spark)
    model_store = ModelFolder(f"{folder}/models")
    log = score_log(f"{folder}/log")
    train = read_known_outcomes(spark, data_dir)
    best_model = compare_candidates(
        train, APPLICATION_FEATURES, candidates, model_store
    ).winner

    served_model = model_store.load_winner(spark)
    sinks = ScoreSinks(
        log=log, rejects=create_rejected_message_log(f"{folder}/rejects")
    )
    stream = stream_messages(spark, data_dir)
    start_scoring(
        stream, served_model, sinks, backfill_runner(folder)
    ).awaitTermination()

    stream_scores = extend(log.read(spark), {"model_name": literal(served_model.name)})
    events = decode_applications(read_messages(spark, data_dir)).filter(IS_SCORABLE)
    batch_scores = best_model.score(events, f"batch_{SCORE}").select(
        *POSITION, f"batch_{SCORE}"
    )
    return stream_scores.select(*POSITION, ID, "model_name", SCORE).join(
        batch_scores, list(POSITION), "left"
    )


def _fit_and_score(
    spark: SparkSession, data_dir: str, candidate: Candidate
) -> DataFrame:
    split_df = random_split(read_known_outcomes(spark, data_dir))
    (model,) = fit_candidates(
        split_df.filter(IS_FIT), APPLICATION_FEATURES, [candidate]
    )
    columns = {LABEL: f"CAST({LABEL} AS double)", SPLIT: SPLIT, SCORE: SCORE}
    return project(model.score(split_df), [ID], columns)
