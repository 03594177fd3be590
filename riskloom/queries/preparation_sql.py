"""DuckDB SQL for the data loading and cleaning queries."""

from riskloom.queries.inputs_sql import LABELLED, format_each, finite_or_null
from riskloom.schema import CATEGORIES, NUMERICS


def _unpivot_table(table: str) -> str:
    """Build SQL that unpivots a table into string values with column name, position and type."""
    return f"""
        SELECT sk_id, column_name, cell, ordinal_position::INT AS ordinal, data_type
        FROM (SELECT sk_id_curr AS sk_id, COLUMNS(*)::VARCHAR FROM {table})
             UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE sk_id)))
        JOIN (FROM information_schema.columns WHERE table_name = '{table}') USING (column_name)"""


_BOTH_TABLES = f"""
    SELECT 'train' AS dataset, * FROM ({_unpivot_table("train_applications")})
    UNION ALL SELECT 'test', * FROM ({_unpivot_table("test_applications")})"""

CSV_COLUMN_REPORT = f"""
    SELECT dataset, column_name, ordinal,
           CASE WHEN count(nullif(cell, '')) = 0 OR data_type = 'VARCHAR' THEN 'string'
                WHEN data_type = 'BIGINT' THEN 'integer' ELSE lower(data_type) END AS kind,
           count(*) AS row_count, count(nullif(cell, '')) AS non_null_count,
           sum({finite_or_null("try_cast(cell AS DOUBLE)")})
               FILTER (data_type IN ('INTEGER', 'BIGINT', 'DOUBLE')) AS finite_sum,
           (sum(length(nullif(cell, ''))) FILTER (data_type = 'VARCHAR'))::BIGINT AS text_length
    FROM ({_BOTH_TABLES}) GROUP BY dataset, column_name, ordinal, data_type"""

FEATURE_PROFILE = f"""
    SELECT column_name,
           CASE WHEN data_type IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN 'numeric'
                WHEN data_type = 'VARCHAR' THEN 'categorical' ELSE 'ignored' END AS role,
           count(*) AS total_rows, count(target) AS labelled_rows,
           count(cell) FILTER (target IS NOT NULL) AS non_null_count,
           count(cell) FILTER (target IS NOT NULL
               AND (data_type != 'DOUBLE' OR isfinite(try_cast(cell AS DOUBLE)))) AS usable_count,
           role != 'ignored' AND usable_count > 0 AS kept
    FROM ({_unpivot_table("train_applications")}) JOIN train_applications ON sk_id = sk_id_curr
    WHERE column_name NOT IN ('sk_id_curr', 'target') GROUP BY column_name, data_type"""

CLEAN_TRAINING_TABLE = f"""
    SELECT sk_id_curr, target::DOUBLE AS target, {format_each("{}", CATEGORIES)},
           {format_each(finite_or_null("{}") + " AS {}", NUMERICS)}
    FROM ({LABELLED})"""

BALANCED_CLASS_WEIGHTS = f"""
    SELECT sk_id_curr, target, count(*) OVER ()
           / (count(DISTINCT target) OVER () * count(*) OVER (PARTITION BY target)) AS weight
    FROM ({LABELLED})"""
