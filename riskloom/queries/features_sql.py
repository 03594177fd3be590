"""DuckDB SQL for the preprocessing queries that use exact statistics."""

from riskloom.queries.inputs_sql import LABELLED, format_each, finite_or_null, stacked
from riskloom.schema import CATEGORIES, NUMERICS

_TEST = "FROM test_applications"

_LABELS = f"""
    SELECT feature, value,
           row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) - 1 AS number
    FROM ({stacked(LABELLED, CATEGORIES)}) WHERE value IS NOT NULL GROUP BY feature, value"""


def _string_index_sql(source_sql: str) -> str:
    return f"""
        SELECT sk_id_curr, feature, coalesce(number, labels, 0)::INT AS number
        FROM ({stacked(source_sql, CATEGORIES)}) LEFT JOIN ({_LABELS}) USING (feature, value)
        LEFT JOIN (SELECT feature, count(*) AS labels FROM ({_LABELS}) GROUP BY 1) USING (feature)"""


_MODE_FILLED = f"""
    SELECT sk_id_curr, feature, coalesce(value, mode) AS label
    FROM ({stacked(_TEST, CATEGORIES)})
    LEFT JOIN (SELECT feature, value AS mode FROM ({_LABELS}) WHERE number = 0) USING (feature)"""

_TRAIN_NUMBERS = stacked(LABELLED, NUMERICS, finite_or_null("{}"))

_Z_SCORES = f"""
    SELECT sk_id_curr, feature, (coalesce(value, middle) - mean) / deviation AS z
    FROM ({stacked(_TEST, NUMERICS, finite_or_null("{}"))})
    LEFT JOIN (
        SELECT feature, middle, avg(coalesce(value, middle)) AS mean,
               if(min(value) = max(value), 1, stddev_pop(coalesce(value, middle))) AS deviation
        FROM (SELECT *, median(value) OVER (PARTITION BY feature) AS middle FROM ({_TRAIN_NUMBERS}))
        GROUP BY feature, middle) USING (feature)"""

LABEL_INDICES = f"""
    SELECT sk_id_curr, {format_each("max(number) FILTER (feature = '{}') AS {}_idx", CATEGORIES)}
    FROM ({_string_index_sql(_TEST)}) GROUP BY sk_id_curr"""

MODE_FILLED_CATEGORIES = f"""
    SELECT sk_id_curr, {format_each("max(label) FILTER (feature = '{}') AS {}", CATEGORIES)}
    FROM ({_MODE_FILLED}) GROUP BY sk_id_curr"""

STANDARDIZED_NUMERICS = f"""
    SELECT sk_id_curr, {format_each("max(z) FILTER (feature = '{}') AS {}_z", NUMERICS)}
    FROM ({_Z_SCORES}) GROUP BY sk_id_curr"""

VALUE_CODES = f"""
    SELECT feature, (row_number() OVER (PARTITION BY feature ORDER BY value != 0, value) - 1)::INT
               AS code,
           value AS slot_value, (count(*) OVER (PARTITION BY feature))::INT AS value_count
    FROM (SELECT feature, value FROM ({_TRAIN_NUMBERS}) WHERE value IS NOT NULL
          UNION SELECT feature, number FROM ({_string_index_sql(LABELLED)}))
    QUALIFY value_count <= 32"""

SCALED_VECTOR_SLOTS = f"""
    WITH layout AS (
        SELECT feature, label, (row_number() OVER (ORDER BY
                   list_position([{format_each("'{}'", [*NUMERICS, *CATEGORIES])}], feature), label) - 1)::INT
                   AS slot
        FROM (SELECT feature, value AS label FROM ({_LABELS})
              UNION SELECT feature, '' FROM ({_TRAIN_NUMBERS}) WHERE value IS NOT NULL))
    SELECT sk_id_curr, feature, slot, if(slot IS NULL, 0, z) AS slot_value,
           (SELECT count(*)::INT FROM layout) AS width
    FROM (SELECT sk_id_curr, feature, '' AS label, z FROM ({_Z_SCORES})
          UNION ALL SELECT sk_id_curr, feature, label, 1 FROM ({_MODE_FILLED}))
    LEFT JOIN layout USING (feature, label) WHERE feature IN (SELECT feature FROM layout)"""
