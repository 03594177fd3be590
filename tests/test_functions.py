from datetime import datetime

import pytest

from riskloom.functions.bands import get_band_field
from riskloom.functions.numbers import (
    finite_or_default,
    parse_decimal,
    parse_integer,
    deterministic_uniform,
)
from riskloom.functions.sql import literal, create_literal_table, index_of
from riskloom.functions.times import (
    format_display_time,
    epoch_micros,
    format_iso_time,
    to_utc_ntz,
    parse_iso_time,
)
from riskloom.runtime import session_settings
from tests.support import INF, NAN, evaluate_expression, collect_sorted_rows

# This local time does not exist in the session time zone because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_evaluates_to(spark, expression, data_type, expected: dict):
    assert evaluate_expression(spark, expression, data_type, list(expected)) == list(
        expected.values()
    )


def test_literals_round_trip_exactly(spark):
    values = [
        "",
        "it's",
        "a\\n",
        "${env:HOME}",
        "-- 陶\n",
        "/* x",
        0.1,
        -5e-324,
        1e308,
        -INF,
        2**62,
        True,
    ]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )


def test_literal_table_preserves_schema_even_when_empty(spark):
    schema = {"name": "string", "auc": "double"}
    assert collect_sorted_rows(
        create_literal_table(spark, schema, [("a", None), ("b", 0.5)])
    ) == [("a", None), ("b", 0.5)]
    empty_df = create_literal_table(spark, schema)
    assert empty_df.dtypes == list(schema.items()) and empty_df.isEmpty()


def test_index_of_puts_null_and_unknown_values_last(spark):
    assert_evaluates_to(
        spark,
        index_of(["b", "", "a"], "x"),
        "string",
        {"b": 0, "": 1, "a": 2, "A": 3, None: 3},
    )
    assert_evaluates_to(spark, index_of([], "x"), "string", {"a": 0, None: 0})


def test_finite_or_default_keeps_zero_and_replaces_non_finite_values(
    spark, either_mode
):
    values = [1.5, 0.0, NAN, INF, -INF, None]
    assert evaluate_expression(spark, finite_or_default("x"), "double", values) == [
        1.5,
        0.0,
        None,
        None,
        None,
        None,
    ]
    assert_evaluates_to(
        spark, finite_or_default("x", -1.0), "string", {"2": 2.0, "junk": -1.0}
    )


def test_parse_decimal_accepts_only_decimal_numbers(spark, either_mode):
    invalid = ["", "nan", "Infinity", "0,31", "1d", "0x1p3", "1 2", "1\n", ".", "١"]
    valid = {" 0.25 ": 0.25, "3e-05": 3e-05, "-.5": -0.5, "+2.": 2.0}
    assert_evaluates_to(
        spark, parse_decimal("x"), "string", valid | dict.fromkeys(invalid)
    )


def test_parse_integer_is_exact_to_64_bits(spark, either_mode):
    valid = {
        "2.0": 2,
        "1e3": 1000,
        "9007199254740993.0": 2**53 + 1,
        str(-(2**63)): -(2**63),
    }
    invalid = ["2.5", str(2**63), "1e-30", "1e400", "two"]
    assert_evaluates_to(
        spark, parse_integer("x"), "string", valid | dict.fromkeys(invalid)
    )


def test_deterministic_uniform_depends_on_key_value_not_type(spark):
    as_int, as_long = (
        evaluate_expression(spark, deterministic_uniform("x", 1), data_type, range(500))
        for data_type in ("int", "bigint")
    )
    assert as_int == as_long
    assert 0 <= min(as_int) < 0.02 and 0.98 < max(as_int) < 1


def test_parse_iso_time_accepts_only_valid_timestamps(spark, either_mode):
    invalid = [
        "",
        "pending",
        "2025-01-32T08:00:00",
        "2025-02-29T08:00:00",
        "2025-01-01T24:00:00",
        "2025-01-01T08:00:60",
        "2025-01-01 08:00:00",
        "2025-01-01T08:00:00Z",
        "2025-01-01T08:00:00.1234567",
        "2025-01-01",
    ]
    valid = {"2025-03-09T02:30:00.25": DST_GAP_TIMESTAMP.replace(microsecond=250_000)}
    assert_evaluates_to(
        spark, parse_iso_time("x"), "string", valid | dict.fromkeys(invalid)
    )


def test_time_functions_ignore_session_time_zone(spark):
    times = [
        DST_GAP_TIMESTAMP,
        DST_GAP_TIMESTAMP.replace(microsecond=120_000),
        datetime(1969, 12, 31, 0, 0, 0, 1),
    ]
    assert evaluate_expression(spark, format_iso_time("x"), "timestamp_ntz", times) == [
        t.isoformat() for t in times
    ]
    round_trip_expr = to_utc_ntz(f"timestamp_micros({epoch_micros('x')})")
    assert evaluate_expression(spark, round_trip_expr, "timestamp_ntz", times) == times
    expected_display = {
        "2025-03-09T02:30:00.9": "02:30:00 9/3/2025",
        "": "-",
        None: "-",
    }
    assert_evaluates_to(spark, format_display_time("x"), "string", expected_display)


def test_score_on_threshold_maps_to_higher_band(spark):
    scores = [-0.2, 0.0999, 0.1, 0.3999, 0.4, 0.6999, 0.7, 1.3, None, NAN, INF]
    bands = [
        "low",
        "low",
        "low-medium",
        "low-medium",
        "medium",
        "medium",
        "high",
        "high",
    ]
    assert evaluate_expression(spark, get_band_field("x"), "double", scores) == [
        *bands,
        None,
        None,
        None,
    ]
