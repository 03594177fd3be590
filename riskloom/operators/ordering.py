"""Order-dependent computations that avoid processing a whole group in one task.

Spark sorts each window partition in a single task, and the groups here are huge: all cases of a
ROC curve, or a pooled account with a third of the scores. Each group is therefore range-partitioned
into slices. The window runs within each slice, and a few summary rows per slice combine the results.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import aggregate, extend, literal, project, struct
from riskloom.sources.scratch import materialize

SLICE_ID = "_slice"


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row by ``order_by``. Nulls sort first.

    This uses an aggregate rather than a window, so partial aggregation reduces a hot key to one
    row per input partition before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    last_rows = df.groupBy(*keys).agg(
        F.expr(f"max({struct([*order_by, *value_cols])}) AS _last")
    )
    return last_rows.selectExpr(*keys, "_last.*")


def over(
    partition_by: Sequence[str], order_by: Sequence[str] = (), before: bool = False
) -> str:
    """Build an OVER clause whose frame is the whole partition unless ``order_by`` is given.

    An ordered frame ends at the current row, or at the preceding row if ``before`` is set.
    """
    clauses = [f"PARTITION BY {', '.join(partition_by)}"] if partition_by else []
    if order_by:
        frame_end = "1 PRECEDING" if before else "CURRENT ROW"
        clauses.append(
            f"ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        )
    return f"OVER ({' '.join(clauses)})"


def with_slice_ids(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition id as the column ``SLICE_ID``.

    Spark resamples the boundaries on each evaluation, so materialize the result before reusing it.
    """
    partitioned = df.repartitionByRange(*map(F.expr, order_by))
    return extend(partitioned, {SLICE_ID: "spark_partition_id()"})


def with_running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[str],
    groups: Sequence[str] = (),
    store: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Add per-group ``<name>_so_far`` (current row included) and ``<name>_total`` for each value column.

    The ``order_by`` expressions sort ascending and must uniquely identify a row within its group.
    The result reads a range-partitioned copy of ``df``, materialized by ``store``.
    """
    sliced = store(with_slice_ids(df, [*groups, *order_by]))
    slice_keys = [*groups, SLICE_ID]

    offset_exprs = {"_slices": f"count(*) {over(groups)}"}
    total_exprs = {}
    for name in value_cols:
        offset_exprs[f"_{name}_earlier"] = (
            f"sum({name}) {over(groups, [SLICE_ID], before=True)}"
        )
        offset_exprs[f"_{name}_elsewhere"] = f"sum({name}) {over(groups)} - {name}"
        total_exprs[f"{name}_so_far"] = (
            f"coalesce(_{name}_earlier, 0) + sum({name}) {over(slice_keys, order_by)}"
        )
        total_exprs[f"{name}_total"] = (
            f"coalesce(_{name}_elsewhere, 0) + sum({name}) {over(slice_keys)}"
        )

    # Only a slice's first and last groups can span slices, so at most two rows per slice are broadcast.
    subtotals = aggregate(
        sliced, slice_keys, {name: f"sum({name})" for name in value_cols}
    )
    offsets = project(
        subtotals, [], {"_part": struct(slice_keys), **offset_exprs}
    ).filter("_slices > 1")
    joined = sliced.join(
        F.broadcast(offsets), F.expr(f"{struct(slice_keys)} = _part"), "left"
    )
    return project(joined, df.columns, total_exprs)


def compute_slice_boundaries(
    df: DataFrame, order_expr: str, num_slices: int
) -> list[int]:
    """Return ascending values of an integer expression that split ``df`` into roughly equal slices."""
    if num_slices <= 1:
        return []
    quantiles = [i / num_slices for i in range(1, num_slices)]
    boundaries = df.agg(
        F.percentile_approx(F.expr(order_expr), quantiles, max(1000, 10 * num_slices))
    )
    return sorted(set(boundaries.first()[0] or []))


def slice_number(order_expr: str, boundaries: Sequence[int], offset: int = 0) -> str:
    """Build a binary search expression that counts the ascending boundaries below ``order_expr``."""
    if not boundaries:
        return str(offset)
    mid = len(boundaries) // 2
    lower_expr = slice_number(order_expr, boundaries[:mid], offset)
    upper_expr = slice_number(order_expr, boundaries[mid + 1 :], offset + mid + 1)
    return f"IF({order_expr} <= {literal(boundaries[mid])}, {lower_expr}, {upper_expr})"


def with_previous_value(
    df: DataFrame, key: str, order_col: str, value_col: str, boundaries: Sequence[int]
) -> DataFrame:
    """Add ``previous_<value_col>``, the lagged value per key, ordered by the unique ``order_col``.

    ``boundaries`` come from :func:`compute_slice_boundaries`. Only a key's first and last rows in
    each slice go through the second window, which spans the slices.
    """
    output_col = f"previous_{value_col}"
    cross_slice_lag = f"lag({value_col}) OVER (PARTITION BY {key} ORDER BY {order_col})"
    if not boundaries:
        return extend(df, {output_col: cross_slice_lag})

    slice_window = f"OVER (PARTITION BY {key}, {SLICE_ID} ORDER BY {order_col})"
    flagged = extend(
        extend(df, {SLICE_ID: slice_number(order_col, boundaries)}),
        {
            "_previous": f"lag({value_col}) {slice_window}",
            "_first": f"lag({order_col}) {slice_window} IS NULL",
            "_last": f"lead({order_col}) {slice_window} IS NULL",
        },
    )
    interior_rows = project(
        flagged.filter("NOT (_first OR _last)"), df.columns, {output_col: "_previous"}
    )
    boundary_exprs = {output_col: f"IF(_first, {cross_slice_lag}, _previous)"}
    return interior_rows.unionByName(
        project(flagged.filter("_first OR _last"), df.columns, boundary_exprs)
    )
