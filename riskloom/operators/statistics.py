"""Per-column statistics of training data, computed for many columns per pass.

To count values, columns are unpivoted into ``(slot, value)`` pairs and grouped, so that frequent
values are partially aggregated before the shuffle. Sketches and moments are plain aggregates.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import batched

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row

from riskloom.functions.numbers import finite_or_default
from riskloom.functions.sql import aggregate, array, literal, project, quote
from riskloom.operators.ordering import over, with_running_totals
from riskloom.runtime import map_concurrently
from riskloom.sources.scratch import working_tables

# Maximum rank error of an approximate median, as a fraction of the row count.
RANK_ERROR = 0.0005

# A task buffers 50,000 values for each sketch, and a single task merges all sketches of a job.
SKETCHES_PER_JOB = 20

# The random forest treats a slot with at most this many distinct values as categorical.
MAX_CODED_VALUES = 32


def count_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count ``n`` of each non-null ``value`` in each categorical column, indexed by ``slot``."""
    labels_df = _unpivot(df, (f"CAST({quote(name)} AS string)" for name in columns))
    return aggregate(labels_df, ["slot", "value"], {"n": "count(*)"})


def labels_by_frequency(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Collect each column's non-null labels for a model, by descending frequency with ties in byte order."""
    return order_labels_by_frequency(
        count_labels(df, columns).collect() if columns else [], columns
    )


def order_labels_by_frequency(
    counts: Iterable[Row], columns: Sequence[str]
) -> dict[str, list[str]]:
    """Group the rows of :func:`count_labels` into one label list per column, most frequent first."""
    labels: dict[str, list[str]] = {name: [] for name in columns}
    for slot, label, _ in sorted(counts, key=lambda row: (-row.n, row.value)):
        labels[columns[slot]].append(label)
    return labels


def get_low_cardinality_columns(
    df: DataFrame, columns: Sequence[str], max_labels: int = MAX_CODED_VALUES
) -> list[str]:
    """Return the columns with at most ``max_labels`` distinct labels, without collecting the labels."""
    cardinalities = dict(count_labels(df, columns).groupBy("slot").count().collect())
    return [
        name
        for slot, name in enumerate(columns)
        if cardinalities.get(slot, 0) <= max_labels
    ]


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return each column's most frequent label (the smallest on a tie), or None if it has no labels."""
    if not columns:
        return {}
    mode_agg = {"mode": "min_by(value, struct(-n, value))"}
    modes = dict(aggregate(count_labels(df, columns), ["slot"], mode_agg).collect())
    return {name: modes.get(slot) for slot, name in enumerate(columns)}


def compute_approx_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return an observed value near the median of each column's finite values, or None if it has none."""
    quantiles = _approx_quantiles(df, columns, [0.5])
    return {
        name: median[0] if median else None for name, median in zip(columns, quantiles)
    }


def exact_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column's finite values, or None if it has none.

    Spark's built-in ``median`` gathers all distinct values of a column in one task. To avoid that,
    approximate quantiles first bound the median. Values outside the bounds only need to be counted,
    so they are replaced with -inf or +inf, and only the narrow range in between is ranked.
    """
    median_bounds = _approx_quantiles(
        df, columns, [0.5 - 3 * RANK_ERROR, 0.5 + 3 * RANK_ERROR]
    )
    bounded_exprs = {}
    for name, bounds in zip(columns, median_bounds):
        if bounds:
            value, (low, high) = finite_or_default(quote(name)), map(literal, bounds)
            bounded_exprs[name] = (
                f"CASE WHEN {value} < {low} THEN {literal(-math.inf)} "
                f"WHEN {value} > {high} THEN {literal(math.inf)} ELSE {value} END"
            )
    medians = _exact_medians(df, bounded_exprs)
    out_of_bounds_cols = [
        name for name, median in medians.items() if not math.isfinite(median)
    ]
    medians |= _exact_medians(
        df, {name: finite_or_default(quote(name)) for name in out_of_bounds_cols}
    )
    return {name: medians.get(name) for name in columns}


def means_and_deviations(
    df: DataFrame, exprs: Mapping[str, str]
) -> dict[str, tuple[float, float]]:
    """Return each expression's mean and population standard deviation (1 if constant). Assumes no nulls."""
    if not exprs:
        return {}
    packed_df = project(df, [], {"packed": array(exprs.values())}, wide=True)
    metrics = Summarizer.metrics("count", "min", "max", "mean", "variance")
    n, *stats = packed_df.agg(metrics.summary(array_to_vector("packed"))).first()[0]
    return {
        name: (low, 1.0) if low == high else (mean, math.sqrt(variance * (n - 1) / n))
        for name, low, high, mean, variance in zip(
            exprs, *(stat.tolist() for stat in stats)
        )
    }


def build_value_codes(
    df: DataFrame, exprs: Mapping[str, str], max_values: int = MAX_CODED_VALUES
) -> DataFrame:
    """Build an ordinal encoding for each expression with at most ``max_values`` distinct values.

    Zero is encoded first to keep sparse vectors sparse, then the other values in ascending order. An
    approximate distinct count filters out clearly continuous expressions, since deduplicating them
    would shuffle the whole table. The remaining expressions are counted exactly.
    """
    double_exprs = {name: f"CAST({expr} AS double)" for name, expr in exprs.items()}
    cardinality_agg = {"estimate": "approx_count_distinct(value)"}
    estimates = dict(
        aggregate(
            _unpivot(df, double_exprs.values()), ["slot"], cardinality_agg
        ).collect()
    )
    candidates = [
        name
        for slot, name in enumerate(double_exprs)
        if estimates.get(slot, 0) <= 2 * max_values
    ]

    distinct_df = _unpivot(df, (double_exprs[name] for name in candidates)).distinct()
    code_exprs = {
        "feature": f"CAST({array(map(literal, candidates))}[slot] AS string)",
        "code": f"row_number() {over(['slot'], ['value != 0', 'value'])} - 1",
        "slot_value": "CAST(value AS double)",
        "value_count": f"CAST(count(*) {over(['slot'])} AS int)",
    }
    return project(distinct_df, [], code_exprs).filter(f"value_count <= {max_values}")


def collect_coded_values(
    df: DataFrame, exprs: Mapping[str, str]
) -> dict[str, list[float]]:
    """Collect the result of :func:`build_value_codes` into one value list per feature, ordered by code."""
    values_by_feature = defaultdict(list)
    for name, _, value, _ in sorted(build_value_codes(df, exprs).collect()):
        values_by_feature[name].append(value)
    return dict(values_by_feature)


def _unpivot(df: DataFrame, exprs: Iterable[str]) -> DataFrame:
    """Unpivot to non-null ``(slot, value)`` rows. The outer explode avoids a size check that builds the array twice."""
    packed_df = project(df, [], {"packed": array(exprs)}, wide=True)
    return packed_df.selectExpr("posexplode_outer(packed) AS (slot, value)").filter(
        "value IS NOT NULL"
    )


def _approx_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: list[float]
) -> list[list[float]]:
    """Return observed values near the given quantiles of each column, or an empty list if it has no finite values."""
    percentile_args = f"{array(map(literal, probabilities))}, {round(1 / RANK_ERROR)}"
    sketches = (
        f"percentile_approx({finite_or_default(quote(name))}, {percentile_args})"
        for name in columns
    )
    batch_exprs = map(array, batched(sketches, SKETCHES_PER_JOB))
    results = map_concurrently(
        df.sparkSession, lambda expr: df.selectExpr(expr).first()[0], batch_exprs
    )
    return [quantiles or [] for result in results for quantiles in result]


def _exact_medians(df: DataFrame, exprs: Mapping[str, str]) -> dict[str, float]:
    """Return the median of each expression, averaging the two middle values for an even count."""
    if not exprs:
        return {}
    counts_df = aggregate(
        _unpivot(df, exprs.values()), ["slot", "value"], {"n": "count(*)"}
    )
    names = list(exprs)
    with working_tables(df.sparkSession) as checkpoint:
        ranked_df = with_running_totals(
            counts_df, ["n"], ["value"], ["slot"], checkpoint
        )
        middle_df = ranked_df.filter(
            "2 * (n_so_far - n) <= n_total AND 2 * n_so_far >= n_total"
        )
        return {
            names[slot]: median
            for slot, median in middle_df.groupBy("slot").avg("value").collect()
        }
