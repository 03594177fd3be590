"""Portfolio-level aggregates: exposure, risk band migration and daily score log statistics."""

from pyspark.sql import DataFrame

from riskloom.functions.bands import get_band_name_or_unscored
from riskloom.functions.numbers import finite_or_default, is_finite
from riskloom.functions.sql import aggregate, array, extend, literal, project
from riskloom.operators.ordering import over
from riskloom.schema import ID, SCORE

_DAY = {"score_date": "CAST(ts AS date)"}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000

# A sketch keeps the 2^14 smallest hashes: exact up to that cardinality, then a standard error of 0.8%.
_SKETCH_BITS = 14


def band_exposure(
    applications: DataFrame, scores: DataFrame, group_col: str
) -> DataFrame:
    """Aggregate applicants, credit and expected defaulted credit by ``group_col`` and risk band."""
    credit = finite_or_default("amt_credit")
    banded = extend(
        applications.join(scores, ID, "left"),
        {"risk_band": get_band_name_or_unscored(SCORE)},
    )
    exposure_exprs = {
        "applicants": "count(*)",
        f"mean_{SCORE}": f"avg({SCORE})",
        "credit_sum": f"sum({credit})",
        "expected_default_credit": f"sum({SCORE} * {credit})",
    }
    return aggregate(banded, [group_col, "risk_band"], exposure_exprs)


def band_migration(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Count applicants per transition from old to new band, with their share of the old band."""
    old_df = project(old_scores, [ID], {"old": SCORE})
    new_df = project(new_scores, [ID], {"new": SCORE})
    band_exprs = {
        "old_band": get_band_name_or_unscored("old"),
        "new_band": get_band_name_or_unscored("new"),
    }
    band_pairs = project(old_df.join(new_df, ID, "full"), [], band_exprs)
    transitions = aggregate(band_pairs, list(band_exprs), {"applicants": "count(*)"})
    return extend(
        transitions, {"share": f"applicants / sum(applicants) {over(['old_band'])}"}
    )


def daily_quantiles(score_log: DataFrame) -> DataFrame:
    """Compute the daily count of finite scores and their approximate median and upper percentiles."""
    quantiles = array(map(literal, _QUANTILES.values()))
    sketch = f"percentile_approx({SCORE}, {quantiles}, {_QUANTILE_ACCURACY})"
    summary_exprs = {
        "scores": "count(*)",
        **{name: f"{sketch}[{i}]" for i, name in enumerate(_QUANTILES)},
    }
    scores = extend(score_log.filter(f"ts IS NOT NULL AND {is_finite(SCORE)}"), _DAY)
    return aggregate(scores, list(_DAY), summary_exprs)


def daily_applicants(score_log: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct applicant counts from one sketch per day.

    A theta sketch depends only on the set of ids, so duplicates and row order do not affect it.
    """
    scored = extend(score_log.filter(f"ts IS NOT NULL AND {ID} IS NOT NULL"), _DAY)
    daily_exprs = {
        "log_rows": "count(*)",
        "ids": f"theta_sketch_agg({ID}, {_SKETCH_BITS})",
    }
    cumulative_sketch = f"theta_union_agg(ids, {_SKETCH_BITS}) {over([], list(_DAY))}"
    estimate_exprs = {
        "applicants": "theta_sketch_estimate(ids)",
        "applicants_to_date": f"theta_sketch_estimate({cumulative_sketch})",
    }
    return project(
        aggregate(scored, list(_DAY), daily_exprs), [*_DAY, "log_rows"], estimate_exprs
    )
