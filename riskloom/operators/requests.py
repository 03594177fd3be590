"""Validate client application requests and enrich partial ones from stored records."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from riskloom.functions.numbers import parse_decimal, parse_integer
from riskloom.functions.sql import array, project, quote
from riskloom.operators.features import add_missing_columns
from riskloom.operators.joins import join_lookup, filter_by_keys
from riskloom.operators.messages import (
    BODY,
    NUMBER_MARK,
    STRING_MARK,
    encode_applications,
    get_cast_expressions,
    parse_type_tagged_body,
)
from riskloom.operators.ordering import last_per_key
from riskloom.schema import ARRIVAL_ORDER, ID, REQUEST_FIELDS, Schema

REJECTED_REQUEST: Schema = {
    **ARRIVAL_ORDER,
    "msg_value": "binary",
    "reason": "string",
    "bad_fields": "string",
}


def check_requests(messages: DataFrame) -> DataFrame:
    """Type-check each request body. All fields are optional, and numbers may be quoted.

    The result has the typed fields and a ``reason``: null if the request is accepted, else
    ``not_object``, or ``bad_field`` with the names in ``bad_fields``. Only rejected requests keep
    their body.
    """
    raw_fields = {
        name.upper(): f"{BODY}.{quote(STRING_MARK + name.upper())}"
        for name in REQUEST_FIELDS
    }
    passthrough_cols = [*ARRIVAL_ORDER, "msg_value"]
    typed = project(
        parse_type_tagged_body(messages, raw_fields, passthrough_cols),
        [*passthrough_cols, BODY],
        {
            name: _cast_tagged_field(raw_fields[name.upper()], dtype)
            for name, dtype in REQUEST_FIELDS.items()
        },
        wide=True,
    )
    invalid_fields = array(
        f"IF({name.lower()} IS NULL AND {raw_fields[name]} IS NOT NULL, '{name}', NULL)"
        for name in sorted(raw_fields)
    )
    validated = project(
        typed,
        [*passthrough_cols, *REQUEST_FIELDS],
        {
            "is_object": f"{BODY} IS NOT NULL",
            "failures": f"array_join({invalid_fields}, ',')",
        },
    )
    rejection_exprs = {
        "reason": "CASE WHEN NOT is_object THEN 'not_object' WHEN failures > '' THEN 'bad_field' END",
        "bad_fields": "IF(failures > '', failures, NULL)",
        "msg_value": "IF(is_object AND failures = '', NULL, msg_value)",
    }
    return project(validated, [*ARRIVAL_ORDER, *REQUEST_FIELDS], rejection_exprs)


def select_accepted(validated: DataFrame) -> DataFrame:
    """Return the accepted requests as typed records."""
    return project(
        validated.filter("reason IS NULL"), [*ARRIVAL_ORDER, *REQUEST_FIELDS]
    )


def select_rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected requests with their bodies and rejection reasons."""
    return project(validated.filter("reason IS NOT NULL"), REJECTED_REQUEST)


def get_applicant_records(
    tables: Sequence[DataFrame], requests: DataFrame, row_count: int | None
) -> DataFrame:
    """Return one record of the request fields per applicant, from the first table that has the id.

    For a micro-batch of ``row_count`` requests, only their applicants' records are merged.
    """
    cast_exprs = get_cast_expressions(REQUEST_FIELDS)
    prioritized_tables = (
        project(
            add_missing_columns(table, cast_exprs),
            [],
            {**cast_exprs, "_priority": str(-i)},
        )
        for i, table in enumerate(tables)
    )
    records = reduce(DataFrame.union, prioritized_tables)
    if row_count is not None:
        records = filter_by_keys(records, requests, ID, row_count)
    return last_per_key(records, [ID], ["_priority"]).drop("_priority")


def fill_from_defaults(
    df: DataFrame,
    defaults: DataFrame,
    fields: Iterable[str],
    row_count: int | None = None,
) -> DataFrame:
    """Fill null ``fields`` from ``defaults``, which must have at most one row per applicant."""
    default_cols = {name: f"_default_{name}" for name in fields if name != ID}
    lookup_df = project(
        defaults, [ID], {alias: name for name, alias in default_cols.items()}
    )
    fill_exprs = {
        name: (
            f"coalesce({name}, {default_cols[name]})" if name in default_cols else name
        )
        for name in df.columns
    }
    return project(join_lookup(df, lookup_df, ID, row_count), [], fill_exprs)


def build_enriched_events(
    requests: DataFrame,
    tables: Sequence[DataFrame],
    event_time_expr: str,
    row_count: int | None = None,
) -> DataFrame:
    """Build one message per accepted request, filling null fields from the applicant's record."""
    if tables:
        applicant_records = get_applicant_records(tables, requests, row_count)
        requests = fill_from_defaults(
            requests, applicant_records, REQUEST_FIELDS, row_count
        )
    return encode_applications(requests, ARRIVAL_ORDER, REQUEST_FIELDS, event_time_expr)


def _cast_tagged_field(field: str, dtype: str) -> str:
    """Return an expression that casts a type-tagged field to ``dtype``, yielding null if missing or invalid."""
    text = f"substr({field}, instr({field}, '|') + 1)"
    is_string = f"startswith({field}, '{STRING_MARK}')"
    if dtype == "string":
        return f"IF({is_string}, {text}, NULL)"
    number = parse_integer(text) if dtype == "bigint" else parse_decimal(text)
    return f"IF({is_string} OR startswith({field}, '{NUMBER_MARK}'), {number}, NULL)"
