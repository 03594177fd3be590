"""Tests for application and score messages. The malformed payloads are synthetic."""

import json
import math
from datetime import UTC, datetime, timedelta
from fnmatch import fnmatch

import pyarrow.parquet as pq

from riskloom.operators import requests, stand_ins
from riskloom.operators.messages import decode_utf8, decode_applications
from riskloom.operators.stand_ins import COLUMN_RULES, DoubleRange, IntegerRange
from riskloom.plans.intake import run_intake
from riskloom.queries import intake
from riskloom.queries.inputs import read_model
from riskloom.schema import EVENT_FIELDS
from tests.support import (
    assert_same_rows,
    evaluate_expression,
    make_messages_df,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    "7",
    '[{"SK_ID_CURR": 1}]',
    '{"SK_ID_CURR": 1, "CODE_GENDER": "F',
    '{"SK_ID_CURR": 1, "AMT_CREDIT": [1',
    '{"SK_ID_CURR": 1} and more',
    '{"SK_ID_CURR": 1}, {"SK_ID_CURR": 2}',
    '{"SK_ID_CURR": 1}]',
    '{"SK_ID_CURR":1},null] junk',
    '{"SK_ID_CURR":1},{"_end":0}] junk',
    '{"SK_ID_CURR": 01}',
    '{"SK_ID_CURR": 1, "CODE_GENDER": 1.}',
    '{"SK_ID_CURR": 1,}',
    "{'SK_ID_CURR': 1}",
    '{"SK_ID_CURR": 1, "AMT_CREDIT": NaN}',
    b'{"SK_ID_CURR": 1, "CODE_GENDER": "\xff"}',
]

# Expected value ranges of the synthetic features, mapped to column name glob patterns.
FIELDS_BY_RANGE = {
    (-4000, 0): "days_registration",
    (-3000, 0): "*days_credit_min",
    (-1999, 0): "days_id_publish *days_credit_mean",
    (-1000, 0): "days_last_phone_change",
    (-99, 0): "*days_credit_max *months_balance_min_mean",
    (0, 0): "*overdue_sum",
    (0, 1): "flag_* *_not_* *_ratio *_hour",
    (0, 2): "*_week",
    (0, 3): "cnt_children",
    (0, 4): "def_* *_day *suite_idx",
    (0, 5): "*income_type_idx",
    (0, 6): "*_qrt weekday_*",
    (0, 9): "obs_* *_mon *active_sum *closed_sum *card_sum",
    (0, 10): "occupation_type_idx",
    (0, 14): "*consumer_credit_sum",
    (0, 19): "hour_* *_year *loans_count",
    (0, 24): "*bureau_count",
    (0, 1_999_999): "*debt_sum",
    (0, 4_999_999): "*sum_sum",
    (0.001, 0.051): "region_population_relative",
    (1, 3): "region_rating_client",
    (1, 4): "region_rating_client_w_city",
    (1, 5): "cnt_fam_members",
}


def collect_by_offset(df, *columns) -> list[tuple]:
    return [row[1:] for row in collect_sorted_rows(df, "msg_offset", *columns)]


def finite_or_none(value):
    return None if isinstance(value, float) and not math.isfinite(value) else value


def test_invalid_json_objects_decode_to_nulls_and_fail_validation(spark):
    invalid_df = make_messages_df(spark, *INVALID_JSON_OBJECTS)
    assert collect_by_offset(decode_applications(invalid_df), *EVENT_FIELDS) == [
        (None,) * 18
    ] * len(INVALID_JSON_OBJECTS)
    errors = collect_by_offset(
        requests.check_requests(invalid_df), "reason", "bad_fields"
    )
    assert errors == [("not_object", None)] * len(INVALID_JSON_OBJECTS)


def test_type_mismatch_does_not_affect_other_fields(spark):
    expected = {
        '{"SK_ID_CURR": "1", "AMT_CREDIT": 2, "CODE_GENDER": 3}': (None, 2.0, "3"),
        '{"AMT_CREDIT": {"SK_ID_CURR": 9}, "SK_ID_CURR": 1, "CODE_GENDER": true}': (
            1,
            None,
            "true",
        ),
        '{"SK_ID_CURR": 1.0, "AMT_CREDIT": "2.5", "CODE_GENDER": ""}': (None, None, ""),
        '{"SK_ID_CURR": 9223372036854775808, "AMT_CREDIT": "NaN"}': (None, None, None),
        '{"CODE_GENDER" : 1e2, "AMT_CREDIT": 1e2}': (None, 100.0, "1e2"),
        '{"CODE_GENDER": 12345678901234567890.123}': (
            None,
            None,
            "12345678901234567890.123",
        ),
        '\n{"sk_id_curr": 1,\n"CODE_GENDER": " \\u00e9\\"" } ': (None, None, ' é"'),
    }
    decoded = decode_applications(make_messages_df(spark, *expected))
    assert collect_by_offset(
        decoded, "sk_id_curr", "amt_credit", "code_gender"
    ) == list(expected.values())


def test_filtering_decoded_messages_parses_json_once(spark, data_dir):
    scorable = intake.decode_applications(spark, data_dir).where(
        "sk_id_curr > 0 AND amt_credit > 0"
    )
    assert get_physical_plan(scorable).count("from_json") == 1


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    assert evaluate_expression(
        spark, decode_utf8("x"), "binary", [b"a\xffb", b"", None]
    ) == ["a�b", "", None]


def test_requests_are_type_checked_per_field(spark):
    expected = {
        "{}": None,
        '{"SK_ID_CURR": null, "CODE_GENDER": null, "amt_credit": "x", "note": {"a": 1, "a": 2}}': None,
        '{"SK_ID_CURR": 2.0, "TARGET": "1", "AMT_CREDIT": "-2.5e3", "CODE_GENDER": ""}': None,
        '{"AMT_CREDIT": 1e400, "AMT_ANNUITY": 7}': None,
        '{"SK_ID_CURR": 9007199254740993.0, "CODE_GENDER": ":|1 \\" :2", "_end": "x"}': None,
        '{"AMT_CREDIT": true}': "AMT_CREDIT",
        '{"SK_ID_CURR":1,"AMT_CREDIT":{"a":1,"a":2}}': "AMT_CREDIT",
        '{"CODE_GENDER":{"b":{"a":1,"a":2},"TARGET":"x"},"AMT_CREDIT":["1"]}': "AMT_CREDIT,CODE_GENDER",
        '{"SK_ID_CURR": 2.5}': "SK_ID_CURR",
        '{"SK_ID_CURR": 9223372036854775808}': "SK_ID_CURR",
        '{"TARGET": true, "CODE_GENDER": 1, "AMT_CREDIT": ""}': "AMT_CREDIT,CODE_GENDER,TARGET",
        '{"AMT_CREDIT": [1], "AMT_ANNUITY": "nan", "CODE_GENDER": {}}': "AMT_ANNUITY,AMT_CREDIT,CODE_GENDER",
    }
    validated_df = requests.check_requests(make_messages_df(spark, *expected))
    expected_errors = [
        (bad_fields and "bad_field", bad_fields) for bad_fields in expected.values()
    ]
    assert collect_by_offset(validated_df, "reason", "bad_fields") == expected_errors


def test_published_applications_round_trip(spark, rough_dir):
    source = pq.read_table(
        f"{rough_dir}/test_applications.parquet", columns=list(EVENT_FIELDS)
    )
    expected = [
        [str(row["sk_id_curr"]), *map(finite_or_none, row.values())]
        for row in source.to_pylist()
    ]
    published = intake.application_publish(spark, rough_dir).collect()
    assert_same_rows([(key, *fields) for key, _, *fields in published], expected)

    events = {row.msg_key: json.loads(row.msg_value) for row in published}
    assert_same_rows(
        [(k, *(e.get(n.upper()) for n in EVENT_FIELDS)) for k, e in events.items()],
        expected,
    )
    (event_time,) = {
        datetime.fromisoformat(event["event_time"]) for event in events.values()
    }
    assert abs(datetime.now(UTC) - event_time.replace(tzinfo=UTC)) < timedelta(
        minutes=10
    )


def test_fill_absent_columns_preserves_existing_columns(spark):
    df = table(spark, "sk_id_curr long, PRESENT int", [(1, None), (None, 9)])
    filled = stand_ins.fill_absent_columns(
        df, {"present": IntegerRange(1, 1), "absent": IntegerRange(-2, -2)}
    )
    assert collect_sorted_rows(filled) == [(None, 9, -2), (1, None, -2)]


def test_name_rules_use_first_case_sensitive_match():
    names = [
        "pos_cash_MONTHS_BALANCE_count",
        "install_days_late_mean",
        "prev_app_DAYS_DECISION_mean",
        "age",
    ]
    assert list(stand_ins.match_rules_by_name(names).values()) == [
        IntegerRange(-59, 0, "double"),
        DoubleRange(0, 1000),
        IntegerRange(-3999, 0, "double"),
        DoubleRange(0, 10),
    ]


def assert_follows_rules(df, rules):
    pandas_df = df.toPandas()
    per_applicant = pandas_df.drop_duplicates("sk_id_curr")
    assert len(pandas_df.drop_duplicates(["sk_id_curr", *rules])) == len(per_applicant)
    for name, rule in rules.items():
        values = per_applicant[name]
        span = rule.high - rule.low
        assert values.between(rule.low, rule.high).all()
        assert abs(values.mean() - rule.low - span / 2) <= 0.06 * span
        if isinstance(rule, IntegerRange):
            assert (values % 1 == 0).all() and (
                span > 60 or values.nunique() == span + 1
            )


def test_column_rules_have_expected_ranges():
    assert len(COLUMN_RULES) == 50
    for name, rule in COLUMN_RULES.items():
        expected = [
            bounds
            for bounds, patterns in FIELDS_BY_RANGE.items()
            if any(fnmatch(name, p) for p in patterns.split())
        ]
        assert expected == [(rule.low, rule.high)], name


def test_synthetic_values_are_uniform_and_deterministic_per_id(spark, rough_dir):
    assert_follows_rules(intake.fill_absent_columns(spark, rough_dir), COLUMN_RULES)


def test_name_rules_cover_remaining_103_features(spark, rough_dir):
    filled = intake.fill_by_name_rule(spark, rough_dir)
    rules = stand_ins.match_rules_by_name(
        feature.name for feature in read_model(spark, rough_dir).features
    )
    assert len(filled.columns[3:]) == 103
    assert_follows_rules(filled, {name: rules[name] for name in filled.columns[3:]})


def test_synthetic_features_cover_all_model_inputs(spark, data_dir):
    model = read_model(spark, data_dir)
    events = decode_applications(make_messages_df(spark, {"SK_ID_CURR": 1}))
    output_columns = {
        name.lower()
        for name in stand_ins.with_synthetic_features(events, model.features).columns
    }
    assert output_columns >= {feature.name.lower() for feature in model.features}
