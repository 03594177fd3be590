"""Vectorized decision tree evaluation on Arrow batches, for ensembles too large for a SQL expression."""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A batch's float32 feature values, keyed by slot, with NaN for missing values.
Slots = Mapping[int, np.ndarray]


class Split(NamedTuple):
    """An internal tree node. Values below ``threshold`` go left, with both compared as float32."""

    slot: int
    threshold: float
    unknown_goes_left: bool
    left: "Split | float"
    right: "Split | float"


Tree = Split | float


def iter_splits(*trees: Tree) -> Iterator[Split]:
    """Yield every internal node of the given trees."""
    for tree in trees:
        if isinstance(tree, Split):
            yield tree
            yield from iter_splits(tree.left, tree.right)


def get_leaves(tree: Tree) -> list[float]:
    """Return a tree's leaf values in leaf index order, from left to right."""
    return (
        [*get_leaves(tree.left), *get_leaves(tree.right)]
        if isinstance(tree, Split)
        else [tree]
    )


def predict_leaf_indices(tree: Tree, slots: Slots) -> np.ndarray:
    """Return the leaf index for each row. Children are selected arithmetically to keep NumPy branchless."""
    num_leaves = len(get_leaves(tree))
    leaf_indices = iter(np.arange(num_leaves).astype(np.min_scalar_type(-num_leaves)))

    def traverse(node: Tree) -> np.ndarray:
        if not isinstance(node, Split):
            return next(leaf_indices)
        left = traverse(node.left)
        right = traverse(node.right)
        threshold = np.float32(node.threshold)
        if node.unknown_goes_left:
            return left + (slots[node.slot] >= threshold) * (right - left)
        return right + (slots[node.slot] < threshold) * (left - right)

    return traverse(tree)


def predict_leaf_values(tree: Tree, slots: Slots) -> np.ndarray:
    """Return the predicted leaf value for each row."""
    return np.take(get_leaves(tree), predict_leaf_indices(tree, slots))


def apply_to_slots(
    batch_fn: Callable[[Slots], Sequence[np.ndarray]],
    slot_exprs: Mapping[int, str],
    missing_value: float | None,
) -> Column:
    """Apply ``batch_fn`` to the values of ``slot_exprs`` in an Arrow UDF, returning an array of outputs per row."""
    slot_order = list(slot_exprs)

    @F.arrow_udf("array<double>")
    def walk_trees(vectors: pa.Array) -> pa.Array:
        matrix = (
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(vectors), len(slot_order))
        )
        with np.errstate(over="ignore"):
            matrix_f32 = matrix.astype(np.float32)
        if missing_value is not None:
            matrix_f32[matrix == missing_value] = np.nan
        outputs = batch_fn(dict(zip(slot_order, np.ascontiguousarray(matrix_f32.T))))
        results = np.empty((len(vectors), len(outputs)))
        for index, column in enumerate(outputs):
            results[:, index] = column
        offsets = len(outputs) * np.arange(len(vectors) + 1, dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, results.ravel())

    array_args = ", ".join(f"double({expr})" for expr in slot_exprs.values())
    return walk_trees(F.expr(f"CAST(array({array_args}) AS array<double>)"))
