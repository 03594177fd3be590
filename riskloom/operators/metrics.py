"""Discrimination and calibration metrics for scores. Cases are rows with a 0/1 label and a score."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.bands import RISK_BANDS
from riskloom.functions.sql import (
    aggregate,
    array,
    extend,
    literal,
    project,
    quote,
    records,
)
from riskloom.operators.ordering import (
    SLICE_ID,
    over,
    with_running_totals,
    with_slice_ids,
)
from riskloom.schema import ID, LABEL, SCORE

_CLASS_COUNTS = {
    "positives": f"count_if({LABEL} = 1)",
    "negatives": f"count_if({LABEL} = 0)",
}


def roc_auc(
    cases: DataFrame, groups: Sequence[str] = (), sums: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute the exact ROC AUC per group, with ``positives``, ``negatives`` and ``mean_pd_1``.

    ``auc`` is the fraction of (default, repaid) pairs in which the default scores higher, with ties
    counting half. It is null if a class is absent. Pairs are counted without being materialized,
    first within each slice of the score range, then across slices. ``sums`` maps extra output
    columns to expressions that are summed in the same aggregation.
    """
    total_exprs = {
        **_CLASS_COUNTS,
        "score_sum": f"sum({SCORE})",
        **{name: f"sum({expr})" for name, expr in (sums or {}).items()},
    }
    sum_exprs = {name: f"sum({name})" for name in total_exprs}
    per_score = with_slice_ids(
        aggregate(cases, [*groups, SCORE], total_exprs), [*groups, SCORE]
    )

    negatives_below = (
        f"sum(negatives) {over([*groups, SLICE_ID], [SCORE])} - negatives / 2"
    )
    per_slice = aggregate(
        extend(per_score, {"beaten": negatives_below}),
        [*groups, SLICE_ID],
        {**sum_exprs, "pairs_won": "sum(positives * beaten)"},
    )
    negatives_below = (
        f"CAST(sum(negatives) {over(groups, [SLICE_ID])} - negatives AS double)"
    )
    pair_count = "CAST(sum(positives) AS double) * sum(negatives)"
    metric_exprs = {
        **{name: f"coalesce(sum({name}), 0)" for name in _CLASS_COUNTS},
        f"mean_{SCORE}": "try_divide(sum(score_sum), sum(positives + negatives))",
        "auc": f"try_divide(sum(pairs_won + positives * beaten), {pair_count})",
        **{name: sum_exprs[name] for name in sums or {}},
    }
    return aggregate(
        extend(per_slice, {"beaten": negatives_below}), groups, metric_exprs
    )


def roc_auc_by_segment(cases: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Compute :func:`roc_auc` for each non-null ``label`` of each categorical ``feature``."""
    segments = records(
        {"feature": literal(name), "label": quote(name)} for name in categories
    )
    segment_cases = cases.selectExpr(LABEL, SCORE, segments).filter("label IS NOT NULL")
    return roc_auc(segment_cases, ["feature", "label"])


def approximate_roc_auc(cases: DataFrame, bins: int = 1000) -> DataFrame:
    """Approximate the ROC AUC in one pass without a sort. The error bound is slightly over ``2 / bins``.

    A quantile sketch splits each class into ``bins // 2`` equal-frequency bins. Binning per class
    preserves the error bound regardless of class imbalance or score distribution.
    """
    bins_per_class = bins // 2
    midpoints = array(
        literal((i + 0.5) / bins_per_class) for i in range(bins_per_class)
    )
    sketches = {
        name: f"percentile_approx({SCORE}, {midpoints}, {10 * bins}) FILTER (WHERE {LABEL} = {label})"
        for name, label in (("bad_bins", 1), ("good_bins", 0))
    }
    negatives_below = (
        "aggregate(good_bins, 0D, (n, good) -> n + (1 + sign(bad - good)) / 2)"
    )
    auc = f"aggregate(bad_bins, 0D, (won, bad) -> won + {negatives_below}) / {bins_per_class**2}"
    return project(
        aggregate(cases, [], {**_CLASS_COUNTS, **sketches}), _CLASS_COUNTS, {"auc": auc}
    )


def roc_curve(cases: DataFrame) -> DataFrame:
    """Compute one ROC point per distinct score, highest first, using it as the decline threshold."""
    per_score = aggregate(cases, [SCORE], {**_CLASS_COUNTS, "points": "1L"})
    cumulative = with_running_totals(
        per_score, ["points", *_CLASS_COUNTS], [f"-{SCORE}"]
    )
    curve_exprs = {
        "point": "points_so_far",
        "threshold": SCORE,
        "true_positives": "positives_so_far",
        "false_positives": "negatives_so_far",
        "tpr": "try_divide(positives_so_far, positives_total)",
        "fpr": "try_divide(negatives_so_far, negatives_total)",
    }
    return project(cumulative, [], curve_exprs)


def band_cutoff_metrics(cases: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall of declining at each risk band cutoff."""
    confusion_counts = records(
        {
            "from_band": literal(band.name),
            "cutoff": literal(band.floor),
            "true_positives": f"count_if({LABEL} = 1 AND {SCORE} >= {literal(band.floor)})",
            "false_positives": f"count_if({LABEL} = 0 AND {SCORE} >= {literal(band.floor)})",
            "false_negatives": f"count_if({LABEL} = 1 AND {SCORE} < {literal(band.floor)})",
            "true_negatives": f"count_if({LABEL} = 0 AND {SCORE} < {literal(band.floor)})",
        }
        for band in RISK_BANDS[1:]
    )
    rate_exprs = {
        "flag_precision": "try_divide(true_positives, true_positives + false_positives)",
        "flag_recall": "try_divide(true_positives, true_positives + false_negatives)",
    }
    return extend(cases.selectExpr(confusion_counts), rate_exprs)


def calibration(cases: DataFrame) -> DataFrame:
    """Compare predicted and observed default rates by ascending score decile, breaking ties by id."""
    ranked = with_running_totals(
        project(cases, [ID, LABEL, SCORE], {"n": "1L"}), ["n"], [SCORE, ID]
    )
    deciles = extend(
        ranked, {"decile": "CAST(10 * (n_so_far - 1) DIV n_total + 1 AS int)"}
    )
    summary_exprs = {
        "cases": "count(*)",
        "defaults": f"count_if({LABEL} = 1)",
        f"min_{SCORE}": f"min({SCORE})",
        f"max_{SCORE}": f"max({SCORE})",
        f"mean_{SCORE}": f"avg({SCORE})",
        "default_rate": f"count_if({LABEL} = 1) / count(*)",
    }
    return aggregate(deciles, ["decile"], summary_exprs)
