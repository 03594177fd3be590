"""Measure how a saved model degrades when served with fewer features than it was trained on."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.bands import get_band_field
from riskloom.functions.sql import (
    aggregate,
    array,
    extend,
    literal,
    create_literal_table,
    project,
    records,
)
from riskloom.operators.classifiers import Model
from riskloom.operators.features import with_feature_inputs
from riskloom.operators.metrics import roc_auc
from riskloom.operators.ordering import over
from riskloom.operators.tree_ensemble import TreeEnsemble
from riskloom.schema import ID, LABEL, MESSAGE_FEATURES, SCORE


def fallback_profile(events: DataFrame, model: Model) -> DataFrame:
    """Report how often each message feature falls back to its imputed value or the unknown label."""
    counts_expr = records(
        {
            "feature": literal(feature.name.lower()),
            "slot": literal(slot),
            "messages": "count(*)",
            "missing_count": f"count_if({feature.is_missing})",
            "unseen_count": f"count_if({feature.falls_back} AND NOT {feature.is_missing})",
        }
        for slot, feature in enumerate(model.features)
        if feature.name.lower() in MESSAGE_FEATURES
    )
    share_exprs = {
        "fallback_share": "try_divide(missing_count + unseen_count, messages)"
    }
    return extend(
        with_feature_inputs(events, model.features).selectExpr(counts_expr), share_exprs
    )


def training_serving_skew(enriched_df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Compare full-feature scores with message-only scores, grouped by their pair of risk bands."""
    scored_df = model.score(
        model.score(enriched_df, "_full"), "_message", only=MESSAGE_FEATURES
    )
    band_exprs = {
        "full_band": get_band_field("_full"),
        "message_band": get_band_field("_message"),
    }
    skew_metrics = {
        "applications": "count(*)",
        "mean_full_pd": "avg(_full)",
        "mean_message_pd": "avg(_message)",
        "max_gap": "max(abs(_full - _message))",
    }
    return aggregate(
        project(scored_df, ["_full", "_message"], band_exprs),
        list(band_exprs),
        skew_metrics,
    )


def feature_block_ablation(
    enriched_df: DataFrame, model: Model, blocks: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute ROC AUC, mean score and band changes with ``none``, each, or ``all`` blocks withheld.

    Each labelled application is exploded to one row per variant with that block set to null, so the
    features are built once and a single copy of the model scores all variants.
    """
    variants = ["none", *blocks, "all"]
    mask_exprs = {
        name: f"IF(withheld IN ({literal(block)}, 'all'), NULL, {name})"
        for block, names in blocks.items()
        for name in names
    }
    exploded_df = enriched_df.selectExpr(
        "*", f"explode({array(map(literal, variants))}) AS withheld"
    )
    scored_df = model.score(
        project(
            exploded_df,
            [c for c in exploded_df.columns if c not in mask_exprs],
            mask_exprs,
        )
    )
    banded_df = project(
        scored_df, [ID, LABEL, "withheld", SCORE], {"band": get_band_field(SCORE)}
    )
    baseline_band = get_band_field(
        f"max(IF(withheld = 'none', {SCORE}, NULL)) {over([ID])}"
    )
    comparison_df = extend(
        banded_df, {"changed": f"CAST(band != {baseline_band} AS int)"}
    )
    metrics_df = roc_auc(comparison_df, ["withheld"], sums={"band_changes": "changed"})
    variants_df = create_literal_table(
        enriched_df.sparkSession, {"withheld": "string"}, zip(variants)
    )
    change_exprs = {"band_changes": "coalesce(band_changes, 0)"}
    return project(
        variants_df.join(metrics_df, "withheld", "left"),
        ["withheld", "auc", f"mean_{SCORE}"],
        change_exprs,
    )
