"""Skew-tolerant joins of events to per-applicant tables.

The events are often a micro-batch and the table is huge, so these joins also avoid shuffling
table rows that match no event.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import literal
from riskloom.sources.scratch import truncate_lineage

# Maximum number of keys in a pushed-down IN predicate.
MAX_PUSHDOWN_KEYS = 1000

# Broadcast limits for key-only rows and for full rows of up to a kilobyte each.
MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_ROWS = 50_000

# Keys with fewer rows than this do not cause significant task skew.
MIN_HOT_KEY_ROWS = 20_000


def filter_by_keys(
    table: DataFrame, rows: DataFrame, key: str, row_count: int
) -> DataFrame:
    """Filter ``table`` to the keys present in ``rows``, which has at most ``row_count`` rows.

    For a small batch, the keys are pushed down to the Parquet reader, which can skip most of a
    table sorted by key. Larger key sets are broadcast, so the table is scanned but not shuffled.
    Above the broadcast limit, this falls back to a shuffle join. Spark does not push a join below
    an aggregate, so apply this to stored rows before they are merged.
    """
    keys = rows.select(key)
    if row_count <= MAX_PUSHDOWN_KEYS and dict(keys.dtypes)[key] in (
        "int",
        "bigint",
        "string",
    ):
        key_literals = {
            literal(value) for (value,) in keys.collect() if value is not None
        }
        return table.filter(f"{key} IN ({', '.join(key_literals) or 'NULL'})")
    if row_count <= MAX_BROADCAST_KEYS:
        return table.join(F.broadcast(keys), key, "left_semi")
    return join_totals(table, keys.distinct(), key, "left_semi")


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    row_count: int | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    min_hot_rows: int = MIN_HOT_KEY_ROWS,
) -> DataFrame:
    """Left-join a lookup table that has at most one row per key.

    If ``rows`` has few keys, the matching lookup rows are broadcast to avoid a shuffle. Otherwise
    only hot keys, which may include null, use a broadcast join, and the rest use a shuffle join.
    Choosing a strategy costs a pass over ``rows`` unless a small ``row_count`` is given.
    """

    def broadcast_join(
        left_df: DataFrame, keys: DataFrame, key_count: int
    ) -> DataFrame:
        return left_df.join(
            F.broadcast(filter_by_keys(table, keys, key, key_count)), key, "left"
        )

    if row_count is not None and row_count <= max_broadcast_rows:
        return broadcast_join(rows, rows, row_count)

    counts = truncate_lineage(rows.groupBy(key).count())
    key_count, total_rows, max_key_rows = counts.selectExpr(
        "count(*)", "sum(count)", "max(count)"
    ).first()
    if key_count <= max_broadcast_rows:
        return broadcast_join(rows, counts, key_count)

    lookup_df = (
        filter_by_keys(table, counts, key, key_count)
        if key_count <= MAX_BROADCAST_KEYS
        else table
    )
    skew_threshold = max(min_hot_rows, total_rows // max_broadcast_rows)
    if max_key_rows <= skew_threshold:
        return rows.join(lookup_df, key, "left")

    # At most max_broadcast_rows keys can exceed the threshold, so they are safe to broadcast.
    hot_keys = counts.filter(f"count > {skew_threshold}").select(key)
    broadcast_keys = F.broadcast(hot_keys.toDF("_hot_key"))
    is_hot = F.col(key).eqNullSafe(F.col("_hot_key"))
    hot_df = broadcast_join(
        rows.join(broadcast_keys, is_hot, "left_semi"),
        hot_keys,
        total_rows // skew_threshold,
    )
    return hot_df.unionByName(
        rows.join(broadcast_keys, is_hot, "left_anti").join(lookup_df, key, "left")
    )


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if it is small enough. Otherwise a join shuffles it."""
    return F.broadcast(table) if row_count <= MAX_BROADCAST_KEYS else table


def join_totals(
    rows: DataFrame, totals: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join per-key totals so that adaptive query execution can split skewed partitions of ``rows``.

    Skew join optimization requires both sides to come directly from a shuffle. Recomputing the key
    hides the existing partitioning of ``totals``, at the cost of reshuffling one row per key.
    """
    return rows.join(totals.withColumn(key, F.greatest(key, key)), key, how)
