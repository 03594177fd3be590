"""Select each applicant's latest score and build reports for loan officers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.bands import get_band_field
from riskloom.functions.numbers import finite_or_default, is_finite
from riskloom.functions.sql import aggregate, project
from riskloom.functions.times import format_display_time
from riskloom.operators.cleaning import filter_known_outcomes
from riskloom.schema import ID, SCORE

# A row is usable only if it has an id and a finite score.
IS_USABLE = f"({ID} IS NOT NULL AND {SCORE} IS NOT NULL AND {is_finite(SCORE)})"


def get_latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest usable score and its timestamp per applicant, by log sequence number."""
    latest_exprs = {name: f"max_by({name}, log_seq)" for name in (SCORE, "ts")}
    return aggregate(score_log.filter(IS_USABLE), [ID], latest_exprs)


def join_labels_and_scores(applications: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the applications that have both a known outcome and a score, for evaluation."""
    return filter_known_outcomes(applications).join(scores, ID)


def with_risk_bands(scores: DataFrame, passthrough_cols: Iterable[str]) -> DataFrame:
    """Return ``passthrough_cols``, the score if it is finite, and its band, severity and advice."""
    band_exprs = {
        SCORE: finite_or_default(SCORE),
        "risk_band": get_band_field(SCORE),
        "severity": get_band_field(SCORE, "severity"),
        "advice": get_band_field(SCORE, "advice"),
    }
    return project(scores, passthrough_cols, band_exprs)


def build_score_report(lookup_results: DataFrame) -> DataFrame:
    """Format each id's score and ``ts_text`` for display. ``found`` is false if the score is null."""
    percent = f"100 * {SCORE}"
    display_exprs = {
        "risk_band": get_band_field(SCORE),
        "severity": get_band_field(SCORE, "severity"),
        "percent": f"round({percent}, 2)",
        "gauge": f"greatest(0D, least(100D, {percent}))",
        "shown_time": format_display_time("ts_text"),
    }
    has_score = f"{SCORE} IS NOT NULL"
    report_exprs = {
        "found": has_score,
        SCORE: SCORE,
        "ts_text": "ts_text",
        **{
            name: f"IF({has_score}, {expr}, NULL)"
            for name, expr in display_exprs.items()
        },
    }
    return project(lookup_results, [ID], report_exprs)


def build_review_queue(
    applications: DataFrame, scores: DataFrame, size: int = 100
) -> DataFrame:
    """Return the top ``size`` applications by score, ranked from 1, breaking ties by lowest id."""
    highest_risk = applications.join(scores, ID).orderBy(F.desc(SCORE), ID).limit(size)
    queue_exprs = {
        "risk_rank": f"row_number() OVER (ORDER BY {SCORE} DESC, {ID})",
        SCORE: SCORE,
        "ts": "ts",
        "name_contract_type": "name_contract_type",
        "amt_credit": finite_or_default("amt_credit"),
    }
    return project(highest_risk, [ID], queue_exprs)
