"""DuckDB SQL for decoding, validating and enriching application messages."""

from riskloom.queries.inputs_sql import (
    APPLICATIONS,
    BODIES,
    DECIMAL,
    EVENTS,
    LATEST_ARRIVAL_FIRST,
    risk_band_case,
    format_each,
    finite_or_null,
    with_model_scores,
)
from riskloom.schema import EVENT_FIELDS, REQUEST_FIELDS


def _cast_request_field(name: str, dtype: str) -> str:
    raw_value = f"(body ->> '{name.upper()}')"
    if dtype == "string":
        return f"CASE WHEN json_type(body, '{name.upper()}') = 'VARCHAR' THEN {raw_value} END AS {name}"
    is_valid = f"regexp_full_match({raw_value}, '{DECIMAL}')"
    if dtype == "bigint":
        is_valid += f" AND try_cast({raw_value} AS DECIMAL(38, 18)) % 1 = 0"
    return f"CASE WHEN {is_valid} THEN try_cast({raw_value} AS {dtype}) END AS {name}"


def _coalesce_request_field(name: str, dtype: str) -> str:
    stored_value = (
        finite_or_null(f"record.{name}") if dtype == "double" else f"record.{name}"
    )
    return f"coalesce(request.{name}, {stored_value}) AS {name}"


_FAILURES = format_each(
    "CASE WHEN (body ->> '{}') IS NOT NULL AND {} IS NULL THEN '{}' END",
    sorted(name.upper() for name in REQUEST_FIELDS),
)

_VALIDATED_REQUESTS = f"""
    SELECT *, nullif(concat_ws(',', {_FAILURES}), '') AS bad_fields,
           CASE WHEN body IS NULL THEN 'not_object'
                WHEN bad_fields IS NOT NULL THEN 'bad_field' END AS reason
    FROM (SELECT *, {", ".join(_cast_request_field(*field) for field in REQUEST_FIELDS.items())}
          FROM ({BODIES}))"""

DECODED_APPLICATIONS = f"SELECT msg_partition, msg_offset, {format_each('{}', EVENT_FIELDS)} FROM ({EVENTS})"

REQUEST_VALIDATION_RESULTS = f"""
    SELECT msg_partition, msg_offset, reason IS NULL AS accepted, reason, bad_fields
    FROM ({_VALIDATED_REQUESTS})"""

ENRICHED_EVENTS = f"""
    SELECT msg_partition, msg_offset, request.sk_id_curr::VARCHAR AS event_key,
           {", ".join(_coalesce_request_field(*field) for field in REQUEST_FIELDS.items())},
           arrived_at AS event_time
    FROM ({_VALIDATED_REQUESTS}) request
    LEFT JOIN (FROM ({APPLICATIONS})
               QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY dataset = 'train') = 1
              ) record ON request.sk_id_curr = record.sk_id_curr
    WHERE reason IS NULL"""

_LATEST_REQUESTS = f"""
    SELECT *, count(*) OVER (PARTITION BY sk_id_curr) AS requests
    FROM (SELECT *, event_time AS arrived_at FROM ({ENRICHED_EVENTS})) WHERE sk_id_curr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY {LATEST_ARRIVAL_FIRST}) = 1"""

REQUEST_RISK_BANDS = f"""
    SELECT sk_id_curr, requests, pd_1, arrived_at AS ts, {risk_band_case("pd_1")} AS risk_band
    FROM ({with_model_scores(_LATEST_REQUESTS)})"""
