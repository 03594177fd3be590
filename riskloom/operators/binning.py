"""Compare binned feature distributions between two groups of rows: information value and drift.

Categorical features get one bin per label. Numeric features are split at their exact deciles, and a
value's bin is the number of distinct cut points below it. Null, NaN and infinite values go to the
missing bin. Rows are first aggregated to counts per distinct value, and only the cut points and one
row of totals per feature are broadcast.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import finite_or_default
from riskloom.functions.sql import (
    aggregate,
    array,
    extend,
    literal,
    create_literal_table,
    project,
    quote,
)
from riskloom.operators.cleaning import FeatureColumns
from riskloom.operators.ordering import with_running_totals
from riskloom.runtime import run_concurrently
from riskloom.schema import LABEL
from riskloom.sources.scratch import materialize, working_tables

NUM_BINS = 10
MISSING_BIN = -1

# Floor on each bin's share, which keeps the population stability index finite for empty bins.
_MIN_BIN_SHARE = 0.0001

_GROUP_SIZES = {"first": "count_if(is_first)", "second": "count_if(NOT is_first)"}
_SUMMED_SIZES = {name: f"sum({name})" for name in _GROUP_SIZES}


def information_values(df: DataFrame, columns: FeatureColumns) -> DataFrame:
    """Return each non-empty bin's default and repaid counts, weight of evidence and feature information value.

    Numeric values are first cast to 32-bit floats to match tree models. Categorical labels are indexed
    in byte order. Both metrics are null if either class is absent from the input.
    """
    numeric_exprs = {
        name: finite_or_default(f"CAST({quote(name)} AS float)")
        for name in columns.numerics
    }
    with working_tables(df.sparkSession) as store:
        packed_df = store(
            _packed(df, columns.categories, numeric_exprs, is_first=f"{LABEL} = 1")
        )
        categorical_df, numeric_df, (default_count, repaid_count) = run_concurrently(
            df.sparkSession,
            lambda: _bin_categorical_values(
                _value_counts(packed_df, "labels", columns.categories), store
            ),
            lambda: _bin_numeric_values(
                _value_counts(packed_df, "numbers", list(numeric_exprs)),
                "first + second",
                store,
            ),
            packed_df.selectExpr(*_GROUP_SIZES.values()).first,
        )
        bins_df = materialize(
            categorical_df.unionByName(numeric_df, allowMissingColumns=True)
        )

    bad_share = f"try_divide(first + 0.5D, {default_count})"
    good_share = f"try_divide(second + 0.5D, {repaid_count})"
    woe_df = extend(bins_df, {"woe": f"ln({good_share} / {bad_share})"})
    iv_df = aggregate(
        woe_df,
        ["feature"],
        {"information_value": f"sum(({good_share} - {bad_share}) * woe)"},
    )
    metric_exprs = {"defaults": "first", "repaid": "second", "woe": "woe"}
    bin_stats_df = project(
        woe_df, ["feature", "bin", "label", "max_value"], metric_exprs
    )
    return bin_stats_df.join(F.broadcast(iv_df), "feature")


def population_stability(
    train_df: DataFrame, messages_df: DataFrame, columns: FeatureColumns
) -> DataFrame:
    """Compute each feature's population stability index (``psi``) between messages and training data.

    Bins are derived from the training data only, and all unseen labels share one bin. The index is
    null if either input is empty.
    """
    numeric_exprs = {name: finite_or_default(quote(name)) for name in columns.numerics}
    packed_train_df = _packed(
        train_df, columns.categories, numeric_exprs, is_first="true"
    )
    bin_exprs = {
        "bin": f"IF(value IS NULL, {MISSING_BIN}L, 0L)",
        "label": "IF(first > 0, value, NULL)",
    }
    with working_tables(train_df.sparkSession) as store:
        packed_df = store(
            packed_train_df.union(
                _packed(
                    messages_df, columns.categories, numeric_exprs, is_first="false"
                )
            )
        )
        categorical_df = extend(
            _value_counts(packed_df, "labels", columns.categories), bin_exprs
        )
        categorical_df = aggregate(
            categorical_df, ["feature", *bin_exprs], _SUMMED_SIZES
        )
        numeric_df = _bin_numeric_values(
            _value_counts(packed_df, "numbers", list(numeric_exprs)), "first", store
        )
        bins_df = materialize(
            categorical_df.unionByName(numeric_df, allowMissingColumns=True)
        )
        train_count, message_count = packed_df.selectExpr(
            *_GROUP_SIZES.values()
        ).first()

    p = f"greatest(first / {train_count}, {literal(_MIN_BIN_SHARE)})"
    q = f"greatest(second / {message_count}, {literal(_MIN_BIN_SHARE)})"
    metric_exprs = {
        "train_rows": f"{train_count}L",
        "messages": f"{message_count}L",
        "train_missing": f"sum(IF(bin = {MISSING_BIN}, first, 0))",
        "message_missing": f"sum(IF(bin = {MISSING_BIN}, second, 0))",
        "bins": "count(bin)",
        "psi": (
            f"sum(({q} - {p}) * ln({q} / {p}))"
            if train_count and message_count
            else "CAST(NULL AS double)"
        ),
    }
    features_df = create_literal_table(
        train_df.sparkSession,
        {"feature": "string"},
        zip([*columns.categories, *numeric_exprs]),
    )
    return aggregate(
        bins_df.unionByName(features_df, allowMissingColumns=True),
        ["feature"],
        metric_exprs,
    )


def _packed(
    df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_exprs: Mapping[str, str],
    is_first: str,
) -> DataFrame:
    labels_expr = array(f"CAST({quote(name)} AS string)" for name in categorical_cols)
    columns = {
        "labels": f"CAST({labels_expr} AS array<string>)",
        "numbers": f"CAST({array(numeric_exprs.values())} AS array<double>)",
        "is_first": is_first,
    }
    return project(df, [], columns, wide=True)


def _value_counts(
    packed_df: DataFrame, array_col: str, feature_names: Sequence[str]
) -> DataFrame:
    """Count the rows in the ``first`` and ``second`` groups for each ``feature`` and ``value``."""
    exploded_df = packed_df.selectExpr(
        "is_first", f"posexplode({array_col}) AS (slot, value)"
    )
    feature_expr = {
        "feature": f"CAST({array(map(literal, feature_names))}[slot] AS string)"
    }
    return project(
        aggregate(exploded_df, ["slot", "value"], _GROUP_SIZES),
        ["value", *_GROUP_SIZES],
        feature_expr,
    )


def _bin_categorical_values(
    counts_df: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    labels_df = extend(counts_df, {"n": "bigint(value IS NOT NULL)"})
    ranked_df = with_running_totals(labels_df, ["n"], ["value"], ["feature"], store)
    return project(
        ranked_df,
        ["feature", "first", "second"],
        {"bin": "n_so_far - 1", "label": "value"},
    )


def _bin_numeric_values(
    counts_df: DataFrame, weight_expr: str, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the counts and ``max_value`` per ``bin``, splitting at deciles weighted by ``weight_expr``."""
    counts_df = store(counts_df)
    weighted_df = extend(counts_df, {"n": weight_expr}).filter(
        "value IS NOT NULL AND n > 0"
    )
    ranked_df = with_running_totals(
        weighted_df.select("feature", "value", "n"),
        ["n"],
        ["value"],
        ["feature"],
        store,
    )
    contains_decile = f"(k * n_total + {NUM_BINS - 1}) DIV {NUM_BINS} BETWEEN n_so_far - n + 1 AND n_so_far"
    deciles_df = ranked_df.filter(
        f"exists(sequence(1, {NUM_BINS - 1}), k -> {contains_decile})"
    )
    cut_points_df = aggregate(deciles_df, ["feature"], {"cuts": "collect_list(value)"})

    bin_index_expr = "coalesce(array_size(filter(cuts, cut -> cut < value)), 0)"
    joined_df = counts_df.join(F.broadcast(cut_points_df), "feature", "left")
    binned_df = extend(
        joined_df,
        {"bin": f"bigint(IF(value IS NULL, {MISSING_BIN}, {bin_index_expr}))"},
    )
    return aggregate(
        binned_df, ["feature", "bin"], {**_SUMMED_SIZES, "max_value": "max(value)"}
    )
