"""Synthetic values for model features that are missing from a message.

Scoring does not require them: missing features use the model's fill values, and real history can be
joined in. They are intended for load tests and demos that need varied inputs. Values are derived from
a hash of the ID and the column name, so they are deterministic for each applicant.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.numbers import deterministic_uniform
from riskloom.functions.sql import array, extend, literal, quote
from riskloom.operators.features import (
    CategoricalFeature,
    Feature,
    NumericFeature,
    find_missing_columns,
)
from riskloom.schema import ID


@dataclass(frozen=True)
class IntegerRange:
    """A range of integers from ``low`` to ``high`` inclusive, cast to the SQL type ``kind``."""

    low: int
    high: int
    kind: str = "int"

    def at(self, fraction: str) -> str:
        return f"CAST({self.low} + floor({fraction} * {self.high - self.low + 1}) AS {self.kind})"


@dataclass(frozen=True)
class DoubleRange:
    """A range of doubles between ``low`` and ``high``."""

    low: float
    high: float

    def at(self, fraction: str) -> str:
        return f"({literal(float(self.low))} + {fraction} * {literal(float(self.high - self.low))})"


Rule = IntegerRange | DoubleRange
NameRules = Sequence[tuple[Sequence[str], Rule]]

# Value ranges for specific columns. An ``_idx`` column holds a category index.
COLUMN_RULES: Mapping[str, Rule] = {
    "cnt_children": IntegerRange(0, 3),
    "region_population_relative": DoubleRange(0.001, 0.051),
    "days_registration": IntegerRange(-4000, 0),
    "days_id_publish": IntegerRange(-1999, 0),
    "flag_mobil": IntegerRange(0, 1),
    "flag_emp_phone": IntegerRange(0, 1),
    "flag_work_phone": IntegerRange(0, 1),
    "flag_cont_mobile": IntegerRange(0, 1),
    "flag_phone": IntegerRange(0, 1),
    "flag_email": IntegerRange(0, 1),
    "cnt_fam_members": IntegerRange(1, 5),
    "region_rating_client": IntegerRange(1, 3),
    "region_rating_client_w_city": IntegerRange(1, 4),
    "hour_appr_process_start": IntegerRange(0, 19),
    "reg_region_not_live_region": IntegerRange(0, 1),
    "reg_region_not_work_region": IntegerRange(0, 1),
    "live_region_not_work_region": IntegerRange(0, 1),
    "reg_city_not_live_city": IntegerRange(0, 1),
    "reg_city_not_work_city": IntegerRange(0, 1),
    "live_city_not_work_city": IntegerRange(0, 1),
    "obs_30_cnt_social_circle": IntegerRange(0, 9),
    "def_30_cnt_social_circle": IntegerRange(0, 4),
    "obs_60_cnt_social_circle": IntegerRange(0, 9),
    "def_60_cnt_social_circle": IntegerRange(0, 4),
    "days_last_phone_change": IntegerRange(-1000, 0),
    "amt_req_credit_bureau_hour": IntegerRange(0, 1),
    "amt_req_credit_bureau_day": IntegerRange(0, 4),
    "amt_req_credit_bureau_week": IntegerRange(0, 2),
    "amt_req_credit_bureau_mon": IntegerRange(0, 9),
    "amt_req_credit_bureau_qrt": IntegerRange(0, 6),
    "amt_req_credit_bureau_year": IntegerRange(0, 19),
    "bureau_total_loans_count": IntegerRange(0, 19),
    "bureau_days_credit_mean": IntegerRange(-1999, 0),
    "bureau_days_credit_min": IntegerRange(-3000, 0),
    "bureau_days_credit_max": IntegerRange(-99, 0),
    "bureau_amt_credit_sum_overdue_sum": IntegerRange(0, 0, "double"),
    "bureau_amt_credit_sum_debt_sum": IntegerRange(0, 1_999_999, "double"),
    "bureau_amt_credit_sum_sum": IntegerRange(0, 4_999_999, "double"),
    "bureau_credit_active_active_sum": IntegerRange(0, 9),
    "bureau_credit_active_closed_sum": IntegerRange(0, 9),
    "bureau_credit_type_consumer_credit_sum": IntegerRange(0, 14),
    "bureau_credit_type_credit_card_sum": IntegerRange(0, 9),
    "bureau_debt_over_credit_ratio": IntegerRange(0, 1, "double"),
    "bureau_active_loans_ratio": IntegerRange(0, 1, "double"),
    "bureau_bal_sk_id_bureau_count": IntegerRange(0, 24),
    "bureau_bal_bb_months_balance_min_mean": IntegerRange(-99, 0, "double"),
    "name_type_suite_idx": IntegerRange(0, 4),
    "name_income_type_idx": IntegerRange(0, 5),
    "occupation_type_idx": IntegerRange(0, 10),
    "weekday_appr_process_start_idx": IntegerRange(0, 6),
}

# Fallback ranges, matched by column name substring. Matching is case-sensitive and the first match wins.
NAME_RULES: NameRules = (
    (["MONTHS_BALANCE"], IntegerRange(-59, 0, "double")),
    (["DAYS_"], IntegerRange(-3999, 0, "double")),
    (["ratio", "perc"], DoubleRange(0, 1)),
    (["count", "nunique"], IntegerRange(0, 49, "double")),
    (["sum"], DoubleRange(0, 10_000)),
    (["mean", "max", "min"], DoubleRange(0, 1000)),
    ([""], DoubleRange(0, 10)),
)


def fill_absent_columns(
    df: DataFrame, rules: Mapping[str, Rule] = COLUMN_RULES
) -> DataFrame:
    """Generate each missing column that has a rule. Existing columns are unchanged, including their nulls."""
    missing_cols = find_missing_columns(df, rules)
    return extend(
        df,
        {
            name: rules[name].at(deterministic_uniform(ID, name.lower()))
            for name in missing_cols
        },
        wide=True,
    )


def match_rules_by_name(
    names: Iterable[str], name_rules: NameRules = NAME_RULES
) -> dict[str, Rule]:
    """Return the first matching rule for each name, keyed by lowercase name. Unmatched names are omitted."""
    rules: dict[str, Rule] = {}
    for name in names:
        for substrings, rule in name_rules:
            if any(substring in name for substring in substrings):
                rules.setdefault(name.lower(), rule)
    return rules


def get_numerics_without_rules(features: Iterable[Feature]) -> list[str]:
    """Return the names of numeric features that have no entry in ``COLUMN_RULES``."""
    numeric_names = (
        feature.name for feature in features if isinstance(feature, NumericFeature)
    )
    return [name for name in numeric_names if name.lower() not in COLUMN_RULES]


def with_synthetic_features(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Add synthetic values for missing features, mapping generated category indices to their labels."""
    filled_df = fill_absent_columns(
        df,
        {**COLUMN_RULES, **match_rules_by_name(get_numerics_without_rules(features))},
    )
    label_exprs = {
        f.name: f"get({array(map(literal, f.labels))}, {quote(f.name.lower() + '_idx')})"
        for f in features
        if isinstance(f, CategoricalFeature) and f"{f.name.lower()}_idx" in COLUMN_RULES
    }
    return extend(
        filled_df,
        {name: label_exprs[name] for name in find_missing_columns(df, label_exprs)},
    )
