"""DuckDB SQL for the model evaluation metrics."""

from riskloom.queries.inputs_sql import LATEST_SCORES, auc_by, stacked
from riskloom.schema import CATEGORIES

_CASES = f"FROM train_applications JOIN ({LATEST_SCORES}) USING (sk_id_curr) WHERE target IN (0, 1)"

ROC_AUC = f"SELECT positives, negatives, auc FROM ({auc_by(_CASES)})"

_SEGMENT_MEMBERS = f"""
    SELECT feature, value AS label, target, pd_1
    FROM ({stacked(_CASES, CATEGORIES)}) JOIN ({_CASES}) USING (sk_id_curr) WHERE value IS NOT NULL"""

ROC_AUC_BY_SEGMENT = auc_by(_SEGMENT_MEMBERS, "feature", "label")

ROC_CURVE = f"""
    SELECT DISTINCT dense_rank() OVER downward AS point, pd_1 AS threshold,
           count(*) FILTER (target = 1) OVER downward AS true_positives,
           count(*) FILTER (target = 0) OVER downward AS false_positives,
           true_positives / nullif(count(*) FILTER (target = 1) OVER (), 0) AS tpr,
           false_positives / nullif(count(*) FILTER (target = 0) OVER (), 0) AS fpr
    FROM ({_CASES}) WINDOW downward AS (ORDER BY pd_1 DESC)"""

BAND_CUTOFFS = " UNION ALL ".join(
    f"""
    SELECT '{band}' AS from_band, {cutoff} AS cutoff,
           count(*) FILTER (target = 1 AND pd_1 >= {cutoff}) AS true_positives,
           count(*) FILTER (target = 0 AND pd_1 >= {cutoff}) AS false_positives,
           count(*) FILTER (target = 1) - true_positives AS false_negatives,
           count(*) FILTER (target = 0) - false_positives AS true_negatives,
           avg(target) FILTER (pd_1 >= {cutoff}) AS flag_precision,
           avg((pd_1 >= {cutoff})::INT) FILTER (target = 1) AS flag_recall
    FROM ({_CASES})"""
    for band, cutoff in (("low-medium", "1e-1"), ("medium", "4e-1"), ("high", "7e-1"))
)

CALIBRATION = f"""
    SELECT decile::INT AS decile, count(*) AS cases, sum(target)::BIGINT AS defaults,
           min(pd_1) AS min_pd_1, max(pd_1) AS max_pd_1, avg(pd_1) AS mean_pd_1,
           avg(target) AS default_rate
    FROM (SELECT *, 10 * (row_number() OVER (ORDER BY pd_1, sk_id_curr) - 1) // count(*) OVER () + 1
                    AS decile FROM ({_CASES}))
    GROUP BY decile"""
