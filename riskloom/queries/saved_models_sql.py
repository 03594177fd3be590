"""DuckDB SQL for scoring tables with the saved models."""

from riskloom.queries.history_sql import BLOCKS, enrich_with_history
from riskloom.queries.inputs_sql import (
    APPLICATIONS,
    LATEST_ARRIVAL_FIRST,
    SCORABLE,
    auc_by,
    risk_band_case,
    format_each,
    with_model_scores,
    stacked,
)
from riskloom.queries.scores_sql import BAND_COLUMNS
from riskloom.schema import MESSAGE_FEATURES

_TEST = "FROM test_applications"
_OUTCOMES = "FROM train_applications WHERE target IN (0, 1)"

SCORES_BY_MODEL = (
    f"SELECT model_name, sk_id_curr, pd_1 FROM ({with_model_scores(_TEST, 'true')})"
)

ASSESSMENTS = f"SELECT sk_id_curr, pd_1, {BAND_COLUMNS} FROM ({with_model_scores(enrich_with_history(_TEST))})"

PORTFOLIO_SCORES = f"""
    SELECT dataset, sk_id_curr, target::DOUBLE AS target, pd_1
    FROM ({with_model_scores(enrich_with_history(APPLICATIONS))}) WHERE dataset = 'test' OR target IS NOT NULL"""

MODEL_RANKING = f"""
    SELECT model_name, model_order, coalesce(positives + negatives, 0) AS scored_rows, auc,
           row_number() OVER (ORDER BY auc DESC NULLS LAST, model_order, model_name) = 1 AS is_best
    FROM saved_models
    LEFT JOIN ({auc_by(with_model_scores(enrich_with_history(_OUTCOMES), "true"), "model_name")}) USING (model_name)"""

SERVING_GAP = f"""
    SELECT {risk_band_case("whole.pd_1")} AS full_band, {risk_band_case("part.pd_1")} AS message_band,
           count(*) AS applications, avg(whole.pd_1) AS mean_full_pd,
           avg(part.pd_1) AS mean_message_pd, max(abs(whole.pd_1 - part.pd_1)) AS max_gap
    FROM ({with_model_scores(enrich_with_history(_TEST))}) whole
    JOIN ({with_model_scores(f"SELECT sk_id_curr, {format_each('{}', MESSAGE_FEATURES)} {_TEST}")}) part
    USING (sk_id_curr) GROUP BY full_band, message_band"""

_ABLATION_VARIANTS = " UNION ALL BY NAME ".join(
    f"SELECT '{withheld}' AS withheld, * FROM ({enrich_with_history(_OUTCOMES, withheld)})"
    for withheld in ("none", *BLOCKS, "all")
)

BLOCK_ABLATION = f"""
    WITH variants AS MATERIALIZED (
        SELECT withheld, sk_id_curr, target, pd_1, {risk_band_case("pd_1")} AS band FROM ({with_model_scores(_ABLATION_VARIANTS)}))
    SELECT withheld, auc, mean_pd_1, band_changes
    FROM ({auc_by("FROM variants", "withheld")})
    JOIN (SELECT changed.withheld, count(*) FILTER (changed.band != whole.band) AS band_changes
          FROM variants changed JOIN variants whole USING (sk_id_curr)
          WHERE whole.withheld = 'none' GROUP BY changed.withheld) USING (withheld)"""

FALLBACK_PROFILE = f"""
    SELECT feature, slot::INT AS slot, count(sk_id_curr) AS messages,
           count(sk_id_curr) FILTER (value IS NULL
               OR labels IS NULL AND NOT isfinite(try_cast(value AS DOUBLE))) AS missing_count,
           count(value) FILTER (NOT list_contains(labels, value)) AS unseen_count,
           (missing_count + unseen_count) / nullif(messages, 0) AS fallback_share
    FROM (SELECT slot, lower(feature_names[slot + 1]) AS feature, category_labels[slot + 1] AS labels
          FROM (SELECT *, unnest(range(len(feature_names))) AS slot
                FROM saved_models WHERE model_name = 'current'))
    LEFT JOIN ({stacked(SCORABLE, MESSAGE_FEATURES, "{}::VARCHAR")}) USING (feature)
    WHERE feature IN ({format_each("'{}'", MESSAGE_FEATURES)}) GROUP BY feature, slot"""

_LATEST_APPLICATIONS = f"""
    FROM ({SCORABLE})
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY {LATEST_ARRIVAL_FIRST}) = 1"""

MODEL_SWAP_SCORES = f"""
    SELECT sk_id_curr, max(pd_1) FILTER (model_name = 'current') AS old_pd_1,
           max(pd_1) FILTER (model_name = 'candidate') AS new_pd_1,
           {risk_band_case("old_pd_1")} AS old_band, {risk_band_case("new_pd_1")} AS new_band
    FROM ({with_model_scores(_LATEST_APPLICATIONS, "true")}) GROUP BY sk_id_curr"""
