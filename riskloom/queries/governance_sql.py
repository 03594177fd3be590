"""DuckDB SQL for the population stability index and information value of binned features."""

from riskloom.queries.history_sql import enrich_with_history
from riskloom.queries.inputs_sql import SCORABLE, format_each, finite_or_null, stacked
from riskloom.schema import CATEGORIES, MESSAGE_FEATURES, NUMERICS

_STRING_FEATURES = [
    name for name, dtype in MESSAGE_FEATURES.items() if dtype == "string"
]
_NUMERIC_FEATURES = [
    name for name, dtype in MESSAGE_FEATURES.items() if dtype == "double"
]


def _with_bins(table: str, reference_filter: str = "true") -> str:
    """Build SQL that bins numeric values by the deciles of the rows matching ``reference_filter``.

    The bin index is the number of distinct decile edges below the value, or -1 for null.
    """
    return f"""
        SELECT *, if(value IS NULL, -1, len(list_filter(coalesce(edges, []), lambda e: e < value))) AS bin
        FROM {table} LEFT JOIN (
            SELECT feature,
                   list_distinct(list_transform(
                       range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10])) AS edges
            FROM (SELECT feature, list(value ORDER BY value) AS sorted
                  FROM {table} WHERE value IS NOT NULL AND {reference_filter} GROUP BY feature)
        ) USING (feature)"""


def _union_train_and_serving(columns: list[str], cast_template: str = "{}") -> str:
    return f"""
        SELECT true AS trained, * FROM ({stacked("FROM train_applications", columns, cast_template)})
        UNION ALL SELECT false, * FROM ({stacked(SCORABLE, columns, cast_template)})"""


POPULATION_STABILITY = f"""
    WITH numbers AS MATERIALIZED ({_union_train_and_serving(_NUMERIC_FEATURES, finite_or_null("{}"))}),
    cells AS (
        SELECT feature, trained, if(bin = -1, 'missing', bin::VARCHAR) AS bin
        FROM ({_with_bins("numbers", "trained")})
        UNION ALL
        SELECT feature, trained,
               CASE WHEN value IS NULL THEN 'missing'
                    WHEN bool_or(trained) OVER (PARTITION BY feature, value) THEN 'label ' || value
                    ELSE 'unseen' END
        FROM ({_union_train_and_serving(_STRING_FEATURES)})),
    bins AS (
        SELECT feature, bin, count(*) FILTER (trained) AS old, count(*) FILTER (NOT trained) AS new,
               greatest(old / sum(old) OVER (PARTITION BY feature), 0.0001) AS p,
               greatest(new / sum(new) OVER (PARTITION BY feature), 0.0001) AS q
        FROM cells GROUP BY feature, bin)
    SELECT feature, sum(old)::BIGINT AS train_rows, sum(new)::BIGINT AS messages,
           sum(if(bin = 'missing', old, 0))::BIGINT AS train_missing,
           sum(if(bin = 'missing', new, 0))::BIGINT AS message_missing,
           count(*) AS bins, sum((q - p) * ln(q / p)) AS psi
    FROM bins GROUP BY feature"""

_APPLICATION_FEATURES = f"SELECT sk_id_curr, target, {format_each('{}', CATEGORIES + NUMERICS)} FROM train_applications"

INFORMATION_VALUES = f"""
    WITH cases AS MATERIALIZED (
        SELECT * EXCLUDE (sk_id_curr, history_blocks)
        FROM ({enrich_with_history(_APPLICATION_FEATURES)}) WHERE target IN (0, 1)),
    numbers AS MATERIALIZED (
        SELECT target, feature, {finite_or_null("cell")} AS value
        FROM (SELECT target, COLUMNS(* EXCLUDE (target, {format_each("{}", CATEGORIES)}))::FLOAT FROM cases)
        UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE target)))),
    cells AS (
        SELECT target, feature, bin, NULL AS label, value FROM ({_with_bins("numbers")})
        UNION ALL
        SELECT target, feature,
               if(label IS NULL, -1, dense_rank() OVER (PARTITION BY feature ORDER BY label) - 1), label, NULL
        FROM (SELECT target, {format_each("{}", CATEGORIES)} FROM cases)
        UNPIVOT INCLUDE NULLS (label FOR feature IN ({format_each("{}", CATEGORIES)}))),
    bins AS (
        SELECT feature, bin, label, max(value) AS max_value,
               count(*) FILTER (target = 1) AS defaults, count(*) FILTER (target = 0) AS repaid,
               (repaid + 0.5::DOUBLE) / nullif(sum(repaid) OVER (PARTITION BY feature), 0) AS good,
               (defaults + 0.5::DOUBLE) / nullif(sum(defaults) OVER (PARTITION BY feature), 0) AS bad
        FROM cells GROUP BY feature, bin, label)
    SELECT * EXCLUDE (good, bad), ln(good / bad) AS woe,
           sum((good - bad) * ln(good / bad)) OVER (PARTITION BY feature) AS information_value
    FROM bins"""
