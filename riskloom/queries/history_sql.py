"""DuckDB SQL for the credit-history features."""

from riskloom.queries.inputs_sql import APPLICATIONS, format_each, finite_or_null
from riskloom.schema import CATEGORIES, NUMERICS

_STATUSES = "012345CX"
_LOAN_MEASURES = [
    *(f"months_balance_{stat}" for stat in ("min", "max", "count")),
    *(f"status_{status.lower()}_sum" for status in _STATUSES),
]


def _stats(prefix: str, column: str, statistics: str) -> str:
    return format_each(
        f"{{}}({finite_or_null(column)})::DOUBLE AS {prefix}_{column}_{{}}",
        statistics.split(),
    )


def _counts(prefix: str, column: str, *labels: str) -> str:
    return ", ".join(
        f"(count(*) FILTER ({column} = '{label}'))::DOUBLE "
        f"AS {prefix}{column}_{label.lower().replace(' ', '_')}_sum"
        for label in labels
    )


BUREAU_FEATURES = f"""
    SELECT sk_id_curr, count(*)::DOUBLE AS bureau_total_loans_count,
           {_stats("bureau", "days_credit", "mean min max")},
           {_stats("bureau", "amt_credit_sum_overdue", "sum")},
           {_stats("bureau", "amt_credit_sum_debt", "sum")},
           {_stats("bureau", "amt_credit_sum", "sum")},
           {_counts("bureau_", "credit_active", "Active", "Closed")},
           {_counts("bureau_", "credit_type", "Consumer credit", "Credit card")},
           bureau_amt_credit_sum_debt_sum / nullif(bureau_amt_credit_sum_sum, 0)
               AS bureau_debt_over_credit_ratio,
           bureau_credit_active_active_sum / count(*) AS bureau_active_loans_ratio
    FROM bureau_loans WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"""

BUREAU_BALANCE_FEATURES = f"""
    SELECT sk_id_curr, count(*)::DOUBLE AS bureau_bal_sk_id_bureau_count,
           {", ".join(_stats("bureau_bal_bb", name, "mean min max") for name in _LOAN_MEASURES)}
    FROM (SELECT sk_id_bureau, min(months_balance) AS months_balance_min,
                 max(months_balance) AS months_balance_max,
                 count(months_balance) AS months_balance_count, {_counts("", "status", *_STATUSES)}
          FROM bureau_balances GROUP BY sk_id_bureau)
    JOIN (SELECT DISTINCT sk_id_bureau, sk_id_curr FROM bureau_loans) USING (sk_id_bureau)
    WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"""

PREVIOUS_APPLICATION_FEATURES = f"""
    SELECT sk_id_curr, count(*)::DOUBLE AS prev_app_sk_id_prev_count,
           {_stats("prev_app", "amt_annuity", "mean max min")},
           {_stats("prev_app", "amt_application", "mean max min")},
           {_stats("prev_app", "amt_credit", "mean max min")},
           {_stats("prev_app", "days_decision", "mean max min")},
           {_stats("prev_app", "cnt_payment", "mean sum")},
           {_stats("prev_app", "prev_app_credit_perc", "mean max min")},
           {_counts("prev_app_", "name_contract_status", "Approved", "Refused", "Canceled")}
    FROM (SELECT *, {finite_or_null("amt_application")} / nullif({finite_or_null("amt_credit")}, 0)
                    AS prev_app_credit_perc FROM previous_applications)
    WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"""

INSTALLMENT_FEATURES = f"""
    SELECT sk_id_curr, count(DISTINCT sk_id_prev)::DOUBLE AS install_sk_id_prev_nunique,
           {_stats("install", "payment_diff", "mean max sum")},
           {_stats("install", "days_late", "mean max sum")},
           {_stats("install", "flag_paid_late", "mean sum")},
           {_stats("install", "flag_paid_under", "mean sum")},
           {_stats("install", "amt_payment", "mean sum min max")},
           {_stats("install", "amt_instalment", "mean sum min max")}
    FROM (SELECT *, {finite_or_null("amt_instalment")} - {finite_or_null("amt_payment")} AS payment_diff,
                 days_entry_payment::BIGINT - days_instalment AS delay,
                 (delay + abs(delay)) / 2 AS days_late, sign(days_late) AS flag_paid_late,
                 (payment_diff > 0)::INT AS flag_paid_under
          FROM installment_payments)
    WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"""

POS_CASH_FEATURES = f"""
    SELECT sk_id_curr, count(DISTINCT sk_id_prev)::DOUBLE AS pos_cash_sk_id_prev_nunique,
           {_stats("pos_cash", "months_balance", "min max count")},
           {_stats("pos_cash", "sk_dpd", "mean max sum")},
           {_stats("pos_cash", "sk_dpd_def", "mean max sum")},
           {_counts("pos_cash_", "name_contract_status", "Active", "Completed", "Signed")}
    FROM pos_cash_balances WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"""

CREDIT_CARD_FEATURES = f"""
    SELECT sk_id_curr, count(DISTINCT sk_id_prev)::DOUBLE AS cc_bal_sk_id_prev_nunique,
           {_stats("cc_bal", "months_balance", "min max count")},
           {_stats("cc_bal", "amt_balance", "mean max min")},
           {_stats("cc_bal", "amt_credit_limit_actual", "mean max")},
           {_stats("cc_bal", "amt_drawings_current", "mean max sum")},
           {_stats("cc_bal", "amt_payment_total_current", "mean max sum")},
           {_stats("cc_bal", "sk_dpd", "mean max sum")}
    FROM card_balances WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"""

BLOCKS = {
    "bureau": BUREAU_FEATURES,
    "bureau_bal": BUREAU_BALANCE_FEATURES,
    "prev_app": PREVIOUS_APPLICATION_FEATURES,
    "install": INSTALLMENT_FEATURES,
    "pos_cash": POS_CASH_FEATURES,
    "cc_bal": CREDIT_CARD_FEATURES,
}


def enrich_with_history(source_sql: str, excluded_block: str = "none") -> str:
    """Build SQL that left-joins each non-excluded feature block and counts matches in ``history_blocks``."""
    blocks = [name for name in BLOCKS if excluded_block not in (name, "all")]
    match_count_terms = "".join(
        f" + (b_{name}.sk_id_curr IS NOT NULL)::INT" for name in blocks
    )
    joins = " ".join(
        f"LEFT JOIN ({BLOCKS[name]}) b_{name} USING (sk_id_curr)" for name in blocks
    )
    return (
        f"SELECT *, 0{match_count_terms} AS history_blocks FROM ({source_sql}) {joins}"
    )


ENRICHED_APPLICATIONS = enrich_with_history(
    f"SELECT dataset, sk_id_curr, target, {format_each('{}', CATEGORIES + NUMERICS)} FROM ({APPLICATIONS})"
)

_DIRECT_TABLES = (
    "bureau_loans",
    "previous_applications",
    "installment_payments",
    "pos_cash_balances",
    "card_balances",
)
_APPLICANT_IDS_BY_TABLE = {
    **{
        name: f"SELECT row_number() OVER () AS row_id, sk_id_curr FROM {name}"
        for name in _DIRECT_TABLES
    },
    "bureau_balances": """
        SELECT DISTINCT row_id, sk_id_curr
        FROM (SELECT row_number() OVER () AS row_id, sk_id_bureau FROM bureau_balances)
        JOIN bureau_loans USING (sk_id_bureau)""",
}

HISTORY_COVERAGE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS total_rows,
           (SELECT count(*) FROM {name}) - count(DISTINCT row_id) AS unmatched_rows,
           count(DISTINCT sk_id_curr) AS applicants_with,
           (SELECT count(DISTINCT sk_id_curr) FROM ({APPLICATIONS})) - count(DISTINCT sk_id_curr)
               AS applicants_without,
           coalesce(max(reaching), 0) AS most_rows
    FROM (SELECT *, count(*) OVER (PARTITION BY sk_id_curr) AS reaching FROM ({applicant_ids_sql})
          WHERE sk_id_curr IN (SELECT sk_id_curr FROM ({APPLICATIONS})))"""
    for name, applicant_ids_sql in _APPLICANT_IDS_BY_TABLE.items()
)
