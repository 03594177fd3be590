"""DuckDB SQL that computes the expected sink output of the streaming jobs as batch queries."""

from riskloom.queries.history_sql import enrich_with_history
from riskloom.queries.inputs_sql import (
    LATEST_ARRIVAL_FIRST,
    LATEST_SCORES,
    SCORABLE,
    USABLE_SCORES,
    risk_band_case,
    finite_or_null,
    parse_iso_timestamp,
    with_model_scores,
)
from riskloom.queries.scores_sql import DECODED_SCORE_CELLS

_SCORED = with_model_scores(SCORABLE)
_BY_ARRIVAL = f"(PARTITION BY sk_id_curr ORDER BY {LATEST_ARRIVAL_FIRST})"

SECOND_HALF_OF_TOPIC = """
    SELECT msg_partition, msg_offset, arrived_at,
           decode(msg_key) AS key_text, decode(msg_value) AS value_text
    FROM application_messages
    QUALIFY 2 * epoch_us(arrived_at)
            > epoch_us(min(arrived_at) OVER ()) + epoch_us(max(arrived_at) OVER ())"""

LOGGED_AND_STORED_SCORES = f"""
    SELECT msg_partition, msg_offset, sk_id_curr, pd_1, arrived_at AS ts,
           first(pd_1) OVER {_BY_ARRIVAL} AS stored_pd_1,
           first(arrived_at) OVER {_BY_ARRIVAL} AS stored_ts
    FROM ({_SCORED})"""

MESSAGE_SCORE_TOTALS = f"""
    SELECT sk_id_curr, count(*) AS log_rows, sum(pd_1) AS pd_sum,
           first(pd_1 ORDER BY {LATEST_ARRIVAL_FIRST}) AS pd_1, max(arrived_at) AS ts
    FROM ({_SCORED}) GROUP BY sk_id_curr"""

SCORES_WITH_HISTORY = f"""
    SELECT msg_partition, msg_offset, sk_id_curr, history_blocks, pd_1
    FROM ({with_model_scores(enrich_with_history(SCORABLE))})"""

DELIVERED_SCORE_TOTALS = f"""
    SELECT sk_id_curr, count(*) AS log_rows, sum(pd_1) AS pd_sum, count(*) AS topic_scores,
           last(pd_1 ORDER BY log_seq) AS stored_pd_1, last(ts ORDER BY log_seq) AS stored_ts
    FROM ({USABLE_SCORES}) GROUP BY sk_id_curr"""

MERGED_STORE = f"""
    SELECT sk_id_curr, coalesce(logged.pd_1, held.pd_1) AS pd_1,
           if(logged.pd_1 IS NULL, {parse_iso_timestamp("ts_text")}, logged.ts) AS ts,
           CASE WHEN logged.pd_1 IS NULL THEN 'kept' WHEN held.pd_1 IS NULL THEN 'inserted'
                ELSE 'updated' END AS outcome
    FROM ({DECODED_SCORE_CELLS}) held FULL JOIN ({LATEST_SCORES}) logged USING (sk_id_curr)"""

DEDUPLICATED_SCORES = f"""
    SELECT msg_partition, msg_offset, arrived_at, sk_id_curr, pd_1 FROM ({_SCORED})
    QUALIFY row_number() OVER (PARTITION BY digest ORDER BY arrived_at, msg_partition, msg_offset) = 1"""

LATEST_BY_EVENT_TIME = f"""
    SELECT sk_id_curr, msg_partition, msg_offset, event_time, pd_1,
           row_number() OVER {_BY_ARRIVAL} - 1 AS late_arrivals
    FROM ({_SCORED})
    QUALIFY row_number() OVER (
        PARTITION BY sk_id_curr ORDER BY event_time DESC, {LATEST_ARRIVAL_FIRST}) = 1"""

HOURLY_BANDS = f"""
    SELECT date_trunc('hour', event_time) AS hour_start, {risk_band_case("pd_1")} AS risk_band,
           count(*) AS applications, avg(pd_1) AS mean_pd_1, sum({finite_or_null("amt_credit")}) AS credit_sum
    FROM ({_SCORED}) GROUP BY hour_start, risk_band"""

BAND_CHANGES = f"""
    SELECT *, {risk_band_case("old_pd_1")} AS old_band, {risk_band_case("new_pd_1")} AS new_band
    FROM (SELECT log_seq, sk_id_curr, ts,
                 lag(pd_1) OVER (PARTITION BY sk_id_curr ORDER BY log_seq) AS old_pd_1,
                 pd_1 AS new_pd_1
          FROM ({USABLE_SCORES}))
    WHERE old_band != new_band"""
