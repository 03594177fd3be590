"""Validation splits and class weights for labelled applications.

Splits are derived from a hash of the id, so each application's assignment is deterministic
regardless of row order, file layout or task retries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.numbers import seeded_hash, deterministic_uniform
from riskloom.functions.sql import aggregate, array, extend, literal, project
from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.ordering import over
from riskloom.schema import ID, LABEL

SEED = 1
VALIDATION_FRACTION = 0.2
NUM_FOLDS = 3

SPLIT = "split"
FOLD = "fold"
WEIGHT = "weight"
IS_FIT = f"{SPLIT} = 'fit'"

# The leading bits of a hash determine its bucket. Only buckets containing a split boundary are sorted.
_BUCKET_BITS = 16


def holdout_condition(share: float = VALIDATION_FRACTION, seed: int = SEED) -> str:
    """Return a predicate that is true for each id with probability ``share``."""
    return f"({deterministic_uniform(ID, seed)} < {literal(share)})"


def random_split(
    rows: DataFrame, share: float = VALIDATION_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``: ``validation`` with probability ``share``, else ``fit``."""
    return with_split(rows, holdout_condition(share, seed))


def with_split(rows: DataFrame, is_holdout: str) -> DataFrame:
    """Add ``split``: ``validation`` where the ``is_holdout`` predicate is true, else ``fit``."""
    return extend(rows, {SPLIT: f"IF({is_holdout}, 'validation', 'fit')"})


def stratified_split(
    rows: DataFrame, share: float = VALIDATION_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``, assigning ``share`` of each class to ``validation``, rounded to the nearest row."""
    return with_split(
        with_stratified_split(rows, [share], "_part", seed), "_part = 0"
    ).drop("_part")


def stratified_folds(
    rows: DataFrame, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold``. Within a class, the folds differ in size by at most one row."""
    quantiles = [fold / folds for fold in range(1, folds)]
    return with_stratified_split(rows, quantiles, FOLD, seed)


def with_stratified_split(
    rows: DataFrame,
    quantiles: Sequence[float],
    output_col: str,
    seed: int = SEED,
    store: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Split each class at ``quantiles`` and add the zero-based split index as ``output_col``.

    Rows are ordered by a seeded hash within each class. Two passes over a narrow projection find the
    exact hash at each boundary: a histogram locates its bucket, and only that bucket is ranked. The
    boundaries take one row per class, so the table itself is not shuffled unless it has a million
    classes. They are recomputed on each evaluation unless ``store`` materializes them.
    """
    id_hash = seeded_hash(ID, seed)
    hashed = project(
        rows,
        [LABEL],
        {"draw": id_hash, "bucket": f"shiftright({id_hash}, {64 - _BUCKET_BITS})"},
    )
    boundary_count = len(quantiles) * rows.select(LABEL).distinct().count()
    candidates = hashed.join(
        broadcast_if_small(_locate_split_boundaries(hashed, quantiles), boundary_count),
        [LABEL, "bucket"],
    )
    ranked = extend(
        candidates, {"own_rank": f"row_number() {over([LABEL, 'cut'], ['draw'])}"}
    )
    boundaries = aggregate(
        ranked.filter("own_rank = rank"), [LABEL], {"_limits": "collect_list(draw)"}
    )
    split_index = f"coalesce(array_size(filter(_limits, at -> {id_hash} >= at)), 0)"
    joined = rows.join(
        broadcast_if_small(store(boundaries), boundary_count), LABEL, "left"
    )
    return project(joined, rows.columns, {output_col: split_index})


def with_balanced_weights(
    rows: DataFrame, counted: DataFrame | None = None
) -> DataFrame:
    """Add a class ``weight`` with mean 1 and equal per-class totals over ``counted`` (default: all rows)."""
    class_counts = aggregate(
        rows if counted is None else counted, [LABEL], {"_size": "count(*)"}
    )
    num_classes, total_rows = class_counts.selectExpr(
        "count(*)", "coalesce(sum(_size), 0)"
    ).first()
    joined = rows.join(broadcast_if_small(class_counts, num_classes), LABEL, "left")
    return project(
        joined, rows.columns, {WEIGHT: f"{total_rows}D / ({num_classes}D * _size)"}
    )


def _locate_split_boundaries(
    hashed: DataFrame, quantiles: Sequence[float]
) -> DataFrame:
    """Return the ``bucket`` and in-bucket ``rank`` of the first row after each boundary (``cut``), per class."""
    histogram = extend(
        aggregate(hashed, [LABEL, "bucket"], {"size": "count(*)"}),
        {
            "earlier": f"sum(size) {over([LABEL], ['bucket'])} - size",
            "class_size": f"sum(size) {over([LABEL])}",
        },
    )
    ranks = array(
        f"CAST(round({literal(q)} * class_size) AS bigint) + 1 - earlier"
        for q in quantiles
    )
    bucket_ranks = histogram.selectExpr(
        LABEL, "bucket", "size", f"posexplode({ranks}) AS (cut, rank)"
    )
    return bucket_ranks.filter("rank BETWEEN 1 AND size").drop("size")
