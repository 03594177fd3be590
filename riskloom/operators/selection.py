"""Model selection: score and rank models on the same applications."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame

from riskloom.functions.sql import literal, create_literal_table, project, records
from riskloom.operators.classifiers import Model
from riskloom.operators.metrics import roc_auc
from riskloom.schema import LABEL, SCORE

# Models scored in the same pass share one query plan, which must stay small enough to compile.
MODELS_PER_PASS = 16


def score_with_models(
    df: DataFrame, models: Sequence[Model], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row per model and application, with ``model_name``, ``passthrough_cols`` and the score."""
    scored_batches = (
        _score_in_one_pass(df, batch, passthrough_cols)
        for batch in batched(models, MODELS_PER_PASS)
    )
    return reduce(DataFrame.union, scored_batches)


def _score_in_one_pass(
    df: DataFrame, models: Sequence[Model], passthrough_cols: Sequence[str]
) -> DataFrame:
    for i, model in enumerate(models):
        df = model.score(df, f"_score_{i}")
    unpivot_expr = records(
        {"model_name": literal(model.name), SCORE: f"_score_{i}"}
        for i, model in enumerate(models)
    )
    return df.selectExpr(*passthrough_cols, unpivot_expr).select(
        "model_name", *passthrough_cols, SCORE
    )


def rank_models(
    labelled_df: DataFrame,
    models: Sequence[Model],
    model_orders: Sequence[int] | None = None,
) -> DataFrame:
    """Return one row per model with its exact ROC AUC, flagging exactly one as ``is_best``.

    Ties are broken by the lowest ``model_order``, which defaults to the model's 1-based position.
    """
    candidates = create_literal_table(
        labelled_df.sparkSession,
        {"model_name": "string", "model_order": "int"},
        zip(
            (model.name for model in models), model_orders or range(1, len(models) + 1)
        ),
    )
    metrics = roc_auc(score_with_models(labelled_df, models, [LABEL]), ["model_name"])
    ranking_exprs = {
        "scored_rows": "coalesce(positives + negatives, 0)",
        "auc": "auc",
        "is_best": "row_number() OVER (ORDER BY auc DESC NULLS LAST, model_order, model_name) = 1",
    }
    return project(
        candidates.join(metrics, "model_name", "left"),
        candidates.columns,
        ranking_exprs,
    )
