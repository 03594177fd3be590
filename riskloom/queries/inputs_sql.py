"""DuckDB SQL for inputs and rules shared across checks."""

from collections.abc import Iterable

from riskloom.schema import MESSAGE_FEATURES

DECIMAL = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
ISO_TIME = r"\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
LATEST_ARRIVAL_FIRST = "arrived_at DESC, msg_partition DESC, msg_offset DESC"


def format_each(template: str, names: Iterable[str]) -> str:
    """Substitute each name into the template and join the results with commas."""
    return ", ".join(template.replace("{}", name) for name in names)


def finite_or_null(expr: str) -> str:
    """Build SQL that casts an expression to double, replacing NaN and infinities with null."""
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def parse_iso_timestamp(expr: str) -> str:
    """Build SQL that parses an ISO timestamp string, returning null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{ISO_TIME}') THEN try_cast({expr} AS TIMESTAMP) END"


def risk_band_case(score: str, *labels: str) -> str:
    """Build a CASE expression that maps a score to one of four labels by risk band.

    Labels are ordered from low to high risk and default to the band names.
    """
    low, low_medium, medium, high = labels or ("low", "low-medium", "medium", "high")
    return (
        f"CASE WHEN {score} < 0.1::DOUBLE THEN '{low}' WHEN {score} < 0.4::DOUBLE THEN '{low_medium}' "
        f"WHEN {score} < 0.7::DOUBLE THEN '{medium}' WHEN {score} IS NOT NULL THEN '{high}' END"
    )


def stacked(source_sql: str, columns: Iterable[str], cast_template: str = "{}") -> str:
    """Build SQL that unpivots columns into ``(sk_id_curr, feature, value)`` rows, including nulls."""
    columns = list(columns)
    return f"""
        SELECT sk_id_curr, unnest([{format_each("'{}'", columns)}]) AS feature,
               unnest([{format_each(cast_template, columns)}]) AS value
        FROM ({source_sql})"""


def auc_by(source_sql: str, *group_columns: str) -> str:
    """Build SQL for class counts, mean score and ROC AUC (from the rank sum of defaults) per group."""
    keys = "".join(f"{column}, " for column in group_columns)
    return f"""
        SELECT {keys} count(*) FILTER (target = 1) AS positives,
               count(*) FILTER (target = 0) AS negatives, avg(pd_1) AS mean_pd_1,
               (sum(mid_rank) FILTER (target = 1) - positives * (positives + 1) / 2)
                   / nullif(positives * negatives, 0) AS auc
        FROM (SELECT *, rank() OVER (PARTITION BY {keys} true ORDER BY pd_1)
                        + (count(*) OVER (PARTITION BY {keys} pd_1) - 1) / 2 AS mid_rank
              FROM ({source_sql}))
        GROUP BY ({", ".join(group_columns)})"""


def with_model_scores(
    source_sql: str, model_filter: str = "model_name = 'current'"
) -> str:
    """Build SQL that adds ``model_name`` and ``pd_1`` by recursively traversing the saved trees."""
    return f"""
        WITH RECURSIVE
        inputs AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM ({source_sql})),
        models AS MATERIALIZED (
            SELECT *, (booster ->> '$.learner.learner_model_param.base_score')::DOUBLE AS base,
                   booster -> '$.learner.gradient_booster.model.trees[*]' AS trees
            FROM saved_models WHERE {model_filter}),
        slots AS (
            SELECT model_name, slot, lower(feature_names[slot + 1]) AS feature, missing_value,
                   category_labels[slot + 1] AS labels,
                   fill_values[slot + 1 - len(category_labels)] AS fill
            FROM (SELECT *, unnest(range(len(feature_names))) AS slot FROM models)),
        cells AS (
            UNPIVOT (SELECT row_id, COLUMNS(* EXCLUDE row_id)::VARCHAR FROM inputs)
            ON COLUMNS(* EXCLUDE row_id) INTO NAME feature VALUE cell),
        vectors AS MATERIALIZED (
            SELECT model_name, row_id, slot, nullif(
                       CASE WHEN labels IS NULL THEN coalesce({finite_or_null("cell")}, fill)
                            WHEN cell IS NULL THEN len(labels)
                            ELSE coalesce(list_position(labels, cell) - 1, len(labels)) END,
                       missing_value) AS known
            FROM (SELECT *, unnest((SELECT list(row_id) FROM inputs)) AS row_id FROM slots)
            LEFT JOIN cells USING (row_id, feature)),
        nodes AS MATERIALIZED (
            SELECT model_name, tree_id,
                   unnest(range(json_array_length(tree -> 'left_children')::INT)) AS node,
                   unnest((tree -> 'left_children')::INT[]) AS left_child,
                   unnest((tree -> 'right_children')::INT[]) AS right_child,
                   unnest((tree -> 'split_indices')::INT[]) AS slot,
                   unnest((tree -> 'split_conditions')::DOUBLE[]) AS condition,
                   unnest((tree -> 'default_left')::INT[]) AS default_left
            FROM (SELECT model_name, unnest(trees) AS tree, generate_subscripts(trees, 1) AS tree_id
                  FROM models)),
        walk AS (
            SELECT model_name, row_id, tree_id, node
            FROM nodes JOIN vectors USING (model_name, slot) WHERE node = 0
            UNION ALL
            SELECT model_name, row_id, tree_id,
                   if(coalesce(known::FLOAT < condition::FLOAT, default_left = 1),
                      left_child, right_child)
            FROM walk JOIN nodes USING (model_name, tree_id, node)
            JOIN vectors USING (model_name, row_id, slot) WHERE left_child != -1),
        margins AS (
            SELECT model_name, row_id, sum(condition) AS leaves
            FROM walk JOIN nodes USING (model_name, tree_id, node)
            WHERE left_child = -1 GROUP BY ALL)
        SELECT inputs.* EXCLUDE row_id, model_name,
               1 / (1 + exp(-ln(base / (1 - base)) - leaves)) AS pd_1
        FROM inputs JOIN margins USING (row_id) JOIN models USING (model_name)"""


LABELLED = "SELECT * FROM train_applications WHERE target IS NOT NULL"

APPLICATIONS = """
    SELECT 'train' AS dataset, * FROM train_applications
    UNION ALL BY NAME SELECT 'test' AS dataset, * FROM test_applications"""

USABLE_SCORES = (
    "SELECT * FROM score_log WHERE sk_id_curr IS NOT NULL AND isfinite(pd_1)"
)

LATEST_SCORES = f"""
    SELECT sk_id_curr, pd_1, ts FROM ({USABLE_SCORES})
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY log_seq DESC) = 1"""

BODIES = """
    SELECT * EXCLUDE text,
           CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS body
    FROM (SELECT *, try(decode(msg_value)) AS text FROM application_messages)"""

_DECODED = {
    "string": "body ->> '{0}' AS {1}",
    "double": "CASE WHEN json_type(body, '{0}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "THEN try_cast(body ->> '{0}' AS DOUBLE) END AS {1}",
}

EVENTS = f"""
    SELECT msg_partition, msg_offset, arrived_at, sha256(msg_value) AS digest,
           coalesce({parse_iso_timestamp("(body ->> 'event_time')")}, arrived_at) AS event_time,
           CASE WHEN json_type(body, 'SK_ID_CURR') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> 'SK_ID_CURR' AS BIGINT) END AS sk_id_curr,
           {", ".join(_DECODED[dtype].format(name.upper(), name) for name, dtype in MESSAGE_FEATURES.items())}
    FROM ({BODIES})"""

SCORABLE = f"SELECT * FROM ({EVENTS}) WHERE sk_id_curr IS NOT NULL"
