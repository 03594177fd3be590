"""Index categorical labels by training frequency, at any cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import aggregate, array, project, quote
from riskloom.operators import statistics
from riskloom.operators.features import (
    CategoricalFeature,
    get_value_expressions,
    with_feature_inputs,
)
from riskloom.operators.joins import join_lookup
from riskloom.operators.ordering import with_running_totals
from riskloom.runtime import TooManyRowsError, collect_at_most

INDEX_SUFFIX = "_idx"

# Maximum number of labels to collect and rank on the driver.
MAX_CONSTANT_LABELS = 2000


def index_labels(
    train_df: DataFrame,
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    max_constant_labels: int = MAX_CONSTANT_LABELS,
) -> DataFrame:
    """Return the unique ``key`` and a ``<name>_idx`` per column: the label's rank in ``train_df``.

    Indices start at 0. Null and unseen labels get the index after the last known label.
    """
    try:
        counts = collect_at_most(
            statistics.count_labels(train_df, columns), max_constant_labels, "labels"
        )
    except TooManyRowsError:
        return _index_by_join(train_df, df, key, columns)
    categories = [
        CategoricalFeature(*item)
        for item in statistics.order_labels_by_frequency(counts, columns).items()
    ]
    return project(
        with_feature_inputs(df, categories),
        [key],
        get_value_expressions(categories, INDEX_SUFFIX),
    )


def _index_by_join(
    train_df: DataFrame, df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    counts = statistics.count_labels(train_df, columns).selectExpr("*", "1L AS labels")
    ranked = with_running_totals(counts, ["labels"], ["-n", "value"], ["slot"])
    label_indices = project(
        ranked, [], {"label": "struct(slot, value)", "number": "labels_so_far - 1"}
    )
    cardinalities = dict(ranked.groupBy("slot").count().collect())

    values_expr = array(f"CAST({quote(name)} AS string)" for name in columns)
    exploded = df.selectExpr(key, f"posexplode({values_expr}) AS (slot, value)")
    indexed = join_lookup(
        project(exploded, [key], {"label": "struct(slot, value)"}),
        label_indices,
        "label",
    )
    index_exprs = {
        name
        + INDEX_SUFFIX: f"int(coalesce(max(number) FILTER (WHERE label.slot = {slot}), {cardinalities.get(slot, 0)}))"
        for slot, name in enumerate(columns)
    }
    return aggregate(indexed, [key], index_exprs)
