"""DuckDB SQL for the queries on stored scores."""

from riskloom.queries.inputs_sql import (
    APPLICATIONS,
    DECIMAL,
    LABELLED,
    LATEST_SCORES,
    risk_band_case,
    finite_or_null,
    parse_iso_timestamp,
)

_SEVERITY = risk_band_case("pd_1", "success", "info", "warning", "danger")
_ADVICE = risk_band_case(
    "pd_1",
    "Acceptable",
    "Fairly low; still check",
    "Needs more information",
    "Decline or review very closely",
)
BAND_COLUMNS = f"{risk_band_case('pd_1')} AS risk_band, {_SEVERITY} AS severity, {_ADVICE} AS advice"

_LATEST_CELLS = """
    SELECT row_key,
           last(cell_value ORDER BY written_at) FILTER (cell_name = 'score:pd_1') AS score_text,
           last(cell_value ORDER BY written_at) FILTER (cell_name = 'meta:ts') AS ts_text
    FROM score_cells GROUP BY row_key"""

DECODED_SCORE_CELLS = f"""
    SELECT try_cast(row_key AS BIGINT) AS sk_id_curr, try_cast(score_text AS DOUBLE) AS pd_1, ts_text
    FROM ({_LATEST_CELLS})
    WHERE sk_id_curr::VARCHAR = row_key AND regexp_full_match(score_text, '{DECIMAL}')
          AND isfinite(pd_1)"""

FIRST_STORE_ROWS = f"""
    SELECT row_key, (row_number() OVER (ORDER BY row_key))::INT AS scan_rank, score_text, ts_text
    FROM ({_LATEST_CELLS}) QUALIFY scan_rank <= 5"""

LOOKUP_REPORT = f"""
    SELECT sk_id_curr, pd_1 IS NOT NULL AS found, pd_1, ts_text, {risk_band_case("pd_1")} AS risk_band,
           {_SEVERITY} AS severity, round(100 * pd_1, 2) AS "percent",
           CASE WHEN found THEN greatest(0, least(100, 100 * pd_1)) END AS gauge,
           CASE WHEN found
                THEN coalesce(strftime({parse_iso_timestamp("ts_text")}, '%H:%M:%S %-d/%-m/%Y'), '-')
           END AS shown_time
    FROM (SELECT DISTINCT sk_id_curr FROM ({APPLICATIONS}))
    LEFT JOIN ({DECODED_SCORE_CELLS}) USING (sk_id_curr)"""

TRAIN_SCORE_PREVIEW = f"""
    SELECT sk_id_curr, target::DOUBLE AS target, pd_1, count(*) OVER () AS stored_rows
    FROM ({LABELLED}) JOIN ({LATEST_SCORES}) USING (sk_id_curr) ORDER BY sk_id_curr LIMIT 20"""

BANDED_SCORES = f"""
    SELECT *, {BAND_COLUMNS}
    FROM (SELECT log_seq, sk_id_curr, {finite_or_null("pd_1")} AS pd_1 FROM score_log)"""

BAND_EXPOSURE = f"""
    SELECT dataset, coalesce({risk_band_case("pd_1")}, 'unscored') AS risk_band, count(*) AS applicants,
           avg(pd_1) AS mean_pd_1, sum({finite_or_null("amt_credit")}) AS credit_sum,
           sum(pd_1 * {finite_or_null("amt_credit")}) AS expected_default_credit
    FROM ({APPLICATIONS}) LEFT JOIN ({LATEST_SCORES}) USING (sk_id_curr)
    GROUP BY dataset, risk_band"""

BAND_MIGRATION = f"""
    SELECT *, applicants / sum(applicants) OVER (PARTITION BY old_band) AS share
    FROM (SELECT coalesce({risk_band_case("held.pd_1")}, 'unscored') AS old_band,
                 coalesce({risk_band_case("logged.pd_1")}, 'unscored') AS new_band, count(*) AS applicants
          FROM ({DECODED_SCORE_CELLS}) held FULL JOIN ({LATEST_SCORES}) logged USING (sk_id_curr)
          GROUP BY old_band, new_band)"""

REVIEW_QUEUE = f"""
    SELECT sk_id_curr, (row_number() OVER (ORDER BY pd_1 DESC, sk_id_curr))::INT AS risk_rank,
           pd_1, ts, name_contract_type, {finite_or_null("amt_credit")} AS amt_credit
    FROM test_applications JOIN ({LATEST_SCORES}) USING (sk_id_curr) QUALIFY risk_rank <= 100"""
