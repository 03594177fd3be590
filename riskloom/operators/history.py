"""Build the 118 credit history features by aggregating six child tables to one row per applicant.

Duplicate rows are included and missing numeric values are ignored. All aggregates use partial
aggregation before the shuffle, so a hot key such as a pooled account does not cause skew.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from riskloom.functions.numbers import finite_or_default
from riskloom.functions.sql import aggregate, array, literal, project
from riskloom.operators.joins import join_totals
from riskloom.schema import ID

BUREAU_LOAN_ID = "sk_id_bureau"
PREVIOUS_LOAN_ID = "sk_id_prev"
BLOCK_COUNT = "history_blocks"

# Monthly bureau loan status: 0 on time, 1 to 5 increasingly delinquent, C closed, X unknown.
_BUREAU_STATUSES = ("0", "1", "2", "3", "4", "5", "C", "X")

_PAYMENT_SHORTFALL = (
    f"({finite_or_default('amt_instalment')} - {finite_or_default('amt_payment')})"
)
_PAYMENT_DELAY = f"({finite_or_default('days_entry_payment')} - {finite_or_default('days_instalment')})"

# Per-payment expressions and the aggregate functions applied to each. For unpaid installments,
# all are null except the amount due.
PAYMENT_MEASURES = {
    "payment_diff": (_PAYMENT_SHORTFALL, ("mean", "max", "sum")),
    "days_late": (
        f"IF({_PAYMENT_DELAY} < 0, 0, {_PAYMENT_DELAY})",
        ("mean", "max", "sum"),
    ),
    "flag_paid_late": (f"CAST({_PAYMENT_DELAY} > 0 AS double)", ("mean", "sum")),
    "flag_paid_under": (f"CAST({_PAYMENT_SHORTFALL} > 0 AS double)", ("mean", "sum")),
    "amt_payment": (finite_or_default("amt_payment"), ("mean", "sum", "min", "max")),
    "amt_instalment": (
        finite_or_default("amt_instalment"),
        ("mean", "sum", "min", "max"),
    ),
}


@dataclass(frozen=True)
class HistoryTables:
    """The raw credit history tables."""

    bureau_loans: DataFrame
    bureau_balances: DataFrame
    previous_applications: DataFrame
    installment_payments: DataFrame
    pos_cash_balances: DataFrame
    card_balances: DataFrame


def bureau_features(loans: DataFrame) -> DataFrame:
    """Compute 13 features from each applicant's loans with other lenders."""
    debt = finite_or_default("amt_credit_sum_debt")
    credit = finite_or_default("amt_credit_sum")
    features = {
        "total_loans_count": "count(*)",
        **_statistic_expressions("days_credit", "mean", "min", "max"),
        **_statistic_expressions("amt_credit_sum_overdue", "sum"),
        **_statistic_expressions("amt_credit_sum_debt", "sum"),
        **_statistic_expressions("amt_credit_sum", "sum"),
        **_label_count_expressions("credit_active", "Active", "Closed"),
        **_label_count_expressions("credit_type", "Consumer credit", "Credit card"),
        "debt_over_credit_ratio": f"try_divide(sum({debt}), sum({credit}))",
        "active_loans_ratio": "count_if(credit_active = 'Active') / count(*)",
    }
    return _aggregate_per_applicant(loans, "bureau", features)


def bureau_balance_features(balances: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute 34 features from monthly bureau statuses, aggregated by loan and then by applicant.

    A loan is counted once for each applicant linked to it.
    """
    loan_metrics = {
        **_statistic_expressions("months_balance", "min", "max", "count"),
        **_label_count_expressions("status", *_BUREAU_STATUSES),
    }
    per_loan_df = join_totals(
        distinct_loan_applicant_pairs(loans),
        aggregate(balances, [BUREAU_LOAN_ID], loan_metrics),
        BUREAU_LOAN_ID,
    )
    features = {
        f"{BUREAU_LOAN_ID}_count": "count(*)",
        **{
            f"bb_{m}_{stat}": f"{stat}({m})"
            for m in loan_metrics
            for stat in ("mean", "min", "max")
        },
    }
    return _aggregate_per_applicant(per_loan_df, "bureau_bal", features)


def previous_application_features(applications: DataFrame) -> DataFrame:
    """Compute 21 features from the amounts, terms and outcomes of previous applications."""
    application_credit_ratio = f"try_divide({finite_or_default('amt_application')}, {finite_or_default('amt_credit')})"
    summary_stats = ("mean", "max", "min")
    features = {
        f"{PREVIOUS_LOAN_ID}_count": "count(*)",
        **_statistic_expressions("amt_annuity", *summary_stats),
        **_statistic_expressions("amt_application", *summary_stats),
        **_statistic_expressions("amt_credit", *summary_stats),
        **_statistic_expressions("days_decision", *summary_stats),
        **_statistic_expressions("cnt_payment", "mean", "sum"),
        **_statistic_expressions(
            "prev_app_credit_perc", *summary_stats, value=application_credit_ratio
        ),
        **_label_count_expressions(
            "name_contract_status", "Approved", "Refused", "Canceled"
        ),
    }
    return _aggregate_per_applicant(applications, "prev_app", features)


def installment_features(payments: DataFrame) -> DataFrame:
    """Compute 19 features from payment amounts, shortfalls and delays on previous loans."""
    features = {f"{PREVIOUS_LOAN_ID}_nunique": f"count(DISTINCT {PREVIOUS_LOAN_ID})"}
    for name, (value, statistics) in PAYMENT_MEASURES.items():
        features |= _statistic_expressions(name, *statistics, value=value)
    return _aggregate_per_applicant(payments, "install", features)


def pos_cash_features(balances: DataFrame) -> DataFrame:
    """Compute 13 features from monthly snapshots of point-of-sale (POS) and cash loans."""
    features = {
        f"{PREVIOUS_LOAN_ID}_nunique": f"count(DISTINCT {PREVIOUS_LOAN_ID})",
        **_statistic_expressions("months_balance", "min", "max", "count"),
        **_statistic_expressions("sk_dpd", "mean", "max", "sum"),
        **_statistic_expressions("sk_dpd_def", "mean", "max", "sum"),
        **_label_count_expressions(
            "name_contract_status", "Active", "Completed", "Signed"
        ),
    }
    return _aggregate_per_applicant(balances, "pos_cash", features)


def credit_card_features(statements: DataFrame) -> DataFrame:
    """Compute 18 features from monthly credit card statements."""
    features = {
        f"{PREVIOUS_LOAN_ID}_nunique": f"count(DISTINCT {PREVIOUS_LOAN_ID})",
        **_statistic_expressions("months_balance", "min", "max", "count"),
        **_statistic_expressions("amt_balance", "mean", "max", "min"),
        **_statistic_expressions("amt_credit_limit_actual", "mean", "max"),
        **_statistic_expressions("amt_drawings_current", "mean", "max", "sum"),
        **_statistic_expressions("amt_payment_total_current", "mean", "max", "sum"),
        **_statistic_expressions("sk_dpd", "mean", "max", "sum"),
    }
    return _aggregate_per_applicant(statements, "cc_bal", features)


def build_feature_blocks(history: HistoryTables) -> dict[str, DataFrame]:
    """Build the six feature tables in model slot order, keyed by column prefix."""
    return {
        "bureau": bureau_features(history.bureau_loans),
        "bureau_bal": bureau_balance_features(
            history.bureau_balances, history.bureau_loans
        ),
        "prev_app": previous_application_features(history.previous_applications),
        "install": installment_features(history.installment_payments),
        "pos_cash": pos_cash_features(history.pos_cash_balances),
        "cc_bal": credit_card_features(history.card_balances),
    }


def feature_names(*blocks: DataFrame) -> list[str]:
    """Return the feature column names of the given blocks."""
    return [name for block in blocks for name in block.columns if name != ID]


def enrich_with_history(
    applicants: DataFrame, blocks: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join all history features (null if unmatched) and add the number of matching blocks per id.

    The blocks are already partitioned by id after aggregation, so only ``applicants`` is shuffled,
    and only once. Each block is packed into one array column, which keeps the joins narrow enough
    for whole-stage codegen.
    """
    joined_df = applicants
    for packed_df in _packed(blocks):
        joined_df = joined_df.join(packed_df, ID, "left")
    return _unpack_feature_blocks(joined_df, applicants.columns, blocks)


def history_features(history: HistoryTables) -> DataFrame:
    """Return one row with all features for each applicant who has any credit history."""
    blocks = build_feature_blocks(history)
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), _packed(blocks)
    )
    agg_exprs = {f"_{prefix}": f"first(_{prefix}) IGNORE NULLS" for prefix in blocks}
    return _unpack_feature_blocks(aggregate(unioned_df, [ID], agg_exprs), [ID], blocks)


def _packed(blocks: Mapping[str, DataFrame]) -> Iterator[DataFrame]:
    for prefix, block in blocks.items():
        yield project(block, [ID], {f"_{prefix}": array(feature_names(block))})


def _unpack_feature_blocks(
    df: DataFrame, passthrough_columns: Iterable[str], blocks: Mapping[str, DataFrame]
) -> DataFrame:
    features = {
        name: f"get(_{prefix}, {index})"
        for prefix, block in blocks.items()
        for index, name in enumerate(feature_names(block))
    }
    block_count_expr = " + ".join(
        f"CAST(_{prefix} IS NOT NULL AS int)" for prefix in blocks
    )
    return project(df, passthrough_columns, {**features, BLOCK_COUNT: block_count_expr})


def distinct_applicants(tables: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct non-null applicant ids found in any of the tables."""
    ids = reduce(DataFrame.union, (table.select(ID) for table in tables))
    return ids.filter(f"{ID} IS NOT NULL").distinct()


def distinct_loan_applicant_pairs(loans: DataFrame) -> DataFrame:
    """Return the distinct (bureau loan id, applicant id) pairs, excluding null applicant ids."""
    return loans.filter(f"{ID} IS NOT NULL").select(BUREAU_LOAN_ID, ID).distinct()


def _statistic_expressions(
    name: str, *statistics: str, value: str | None = None
) -> dict[str, str]:
    """Build ``<name>_<statistic>`` aggregates over a column's finite values, or over ``value`` if given."""
    return {
        f"{name}_{stat}": f"{stat}({value or finite_or_default(name)})"
        for stat in statistics
    }


def _label_count_expressions(name: str, *labels: str) -> dict[str, str]:
    """Build ``<name>_<label>_sum`` aggregates that count the rows exactly matching each label."""
    return {
        f"{name}_{label.lower().replace(' ', '_')}_sum": f"count_if({name} = {literal(label)})"
        for label in labels
    }


def _aggregate_per_applicant(
    df: DataFrame, prefix: str, features: Mapping[str, str]
) -> DataFrame:
    agg_exprs = {
        f"{prefix}_{name}": f"CAST({value} AS double)"
        for name, value in features.items()
    }
    return aggregate(df.filter(f"{ID} IS NOT NULL"), [ID], agg_exprs)
