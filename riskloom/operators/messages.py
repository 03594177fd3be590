"""Serialize and deserialize the JSON messages on the application and score topics."""

import secrets
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from riskloom.functions.numbers import finite_or_default
from riskloom.functions.sql import to_ddl, literal, project, quote, struct
from riskloom.functions.times import PROCESSING_TIME, format_iso_time, parse_iso_time
from riskloom.operators.features import add_missing_columns
from riskloom.schema import EVENT_FIELDS, ID, POSITION, SCORE, SCORE_FIELDS, Schema

BODY = "_body"
IS_SCORABLE = f"{ID} IS NOT NULL"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Sentinel that ends the array a payload is wrapped in. It is random so that no payload can forge it.
_END_FIELD = "_end"
_END_VALUE = secrets.randbits(63)

_PAYLOAD = "try_validate_utf8(CAST(msg_value AS string))"
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRING_OR_NUMBER_PATTERN = (
    rf'(?s)"((?:[^"\\]++|\\.)*+)(?:"|\\?\z)|(:)[ \t\r\n]*+({_JSON_NUMBER_PATTERN})'
)
STRING_MARK, NUMBER_MARK = "|", ":|"

# Score message timestamps are ISO 8601 in UTC, truncated to milliseconds.
_SCORE_TIME_FORMAT = literal("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
_SCORE_JSON_OPTIONS = (
    f"map('timestampNTZFormat', {_SCORE_TIME_FORMAT}, 'ignoreNullFields', 'true')"
)

_MESSAGE_KEY = f"CAST(CAST({ID} AS string) AS binary)"


def decode_utf8(binary_expr: str) -> str:
    """Return an expression that decodes bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return f"make_valid_utf8(CAST({binary_expr} AS string))"


def parse_body(messages: DataFrame, fields: Schema, keep: Iterable[str]) -> DataFrame:
    """Return ``keep`` and a ``BODY`` struct, which is null unless ``msg_value`` is a single JSON object.

    Field names are case-sensitive, and a field of the wrong type is null. A string field accepts
    any other value as its JSON text.
    """
    payload = _PAYLOAD
    if string_fields := "|".join(
        name for name, dtype in fields.items() if dtype == "string"
    ):
        # Quote numbers in string fields so that the parser does not round and reformat them.
        number_pattern = rf'("(?:{string_fields})"\s*+:\s*+)({_JSON_NUMBER_PATTERN})'
        payload = (
            f"regexp_replace({payload}, {literal(number_pattern)}, {literal('$1"$2"')})"
        )
    return _parse_payload(messages, payload, fields, keep)


def parse_type_tagged_body(
    messages: DataFrame, field_names: Iterable[str], keep: Iterable[str]
) -> DataFrame:
    """Like :func:`parse_body`, but parse each field as a string tagged with its JSON type.

    Strings, including field names, are prefixed with ``STRING_MARK``. Numbers keep their original
    text and are prefixed with ``NUMBER_MARK``.
    """
    tagged = f"regexp_replace({_PAYLOAD}, {literal(_STRING_OR_NUMBER_PATTERN)}, {literal('$2"$2|$1$3"')})"
    return _parse_payload(
        messages, tagged, {STRING_MARK + name: "string" for name in field_names}, keep
    )


def _parse_payload(
    messages: DataFrame, payload: str, fields: Schema, keep: Iterable[str]
) -> DataFrame:
    # from_json ignores content after the first value. To detect it, wrap the payload in an array
    # and require the second element to be the sentinel.
    wrapped = f"concat('[', {payload}, {literal(f',{{"{_END_FIELD}":{_END_VALUE}}}]')})"
    parsed = f"from_json({wrapped}, 'array<struct<{to_ddl({**fields, _END_FIELD: 'bigint'})}>>', {_STRICT_JSON_OPTIONS})"

    # The explode blocks predicate pushdown. Without it, each filter would parse the JSON again.
    keep = list(keep)
    items = messages.selectExpr(
        *map(quote, keep), f"explode(array({parsed})) AS _items"
    )
    body = f"IF(size(_items) = 2 AND get(_items, 1).{_END_FIELD} = {_END_VALUE}, get(_items, 0), NULL)"
    return project(items, keep, {BODY: body})


def decode_applications(
    messages: DataFrame,
    keep: Iterable[str] = POSITION,
    fields: Schema = EVENT_FIELDS,
    event_time: bool = False,
) -> DataFrame:
    """Return ``keep`` and the typed fields of each application message. Malformed payloads yield nulls.

    If ``event_time`` is set, also parse that field, which is null unless it is an ISO timestamp.
    """
    body_schema = {name.upper(): dtype for name, dtype in fields.items()}
    columns = {name: f"{BODY}.{name.upper()}" for name in fields}
    if event_time:
        body_schema["event_time"] = "string"
        columns["event_time"] = parse_iso_time(f"{BODY}.event_time")
    keep = list(keep)
    return project(parse_body(messages, body_schema, keep), keep, columns)


def encode_applications(
    applications: DataFrame,
    keep: Iterable[str] = (),
    fields: Schema = EVENT_FIELDS,
    event_time_expr: str = PROCESSING_TIME,
) -> DataFrame:
    """Return ``keep`` and one message per application, keyed by id. Missing values are omitted."""
    cast_exprs = get_cast_expressions(fields)
    event = {
        **{name.upper(): cast_exprs[name] for name in fields},
        "event_time": format_iso_time(event_time_expr),
    }
    message = {
        "msg_key": _MESSAGE_KEY,
        "msg_value": f"CAST(to_json({struct(event)}) AS binary)",
    }
    return project(add_missing_columns(applications, fields), keep, message)


def get_cast_expressions(fields: Schema) -> Mapping[str, str]:
    """Return expressions that cast table columns to the message field types. Doubles must be finite."""
    return {
        name: (
            finite_or_default(name)
            if dtype == "double"
            else f"try_cast({name} AS {dtype})"
        )
        for name, dtype in fields.items()
    }


def encode_scores(scores: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Return ``keep`` and one (id, score, timestamp) message per row, keyed by id. Nulls are omitted."""
    fields = struct({ID: ID, SCORE: finite_or_default(SCORE), "ts": "ts"})
    value = f"CAST(to_json({fields}, {_SCORE_JSON_OPTIONS}) AS binary)"
    return project(scores, keep, {"msg_key": _MESSAGE_KEY, "msg_value": value})


def decode_scores(messages: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Return ``keep`` and the id, score and timestamp of each score message."""
    parsed = f"from_json(CAST(msg_value AS string), '{to_ddl(SCORE_FIELDS)}', {_SCORE_JSON_OPTIONS})"
    return messages.selectExpr(*map(quote, keep), f"inline_outer(array({parsed}))")
