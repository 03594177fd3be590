"""Decision trees over indexed feature slots, with their predictions summed into a Spark column.

A small ensemble is compiled to a conditional SQL expression and runs entirely in the JVM. A large one
would take Spark longer to plan, serialize and compile than to run, so it is evaluated on Arrow batches
instead. Both paths select the same leaves.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from riskloom.functions.sql import extend, literal
from riskloom.operators.tree_batches import (
    Split,
    Tree,
    predict_leaf_values,
    apply_to_slots,
    iter_splits,
)

MAX_SQL_SPLITS = 400
LEAF_SUM = "_leaf_sum"


def prune_tree(tree: Tree, constant_slots: Mapping[int, float | None]) -> Tree:
    """Prune the splits determined by the values in ``constant_slots``, where None means missing."""
    if not isinstance(tree, Split):
        return tree
    if tree.slot not in constant_slots:
        return tree._replace(
            left=prune_tree(tree.left, constant_slots),
            right=prune_tree(tree.right, constant_slots),
        )
    value = constant_slots[tree.slot]
    is_below = value is not None and np.float32(value) < np.float32(tree.threshold)
    goes_left = tree.unknown_goes_left if value is None else is_below
    return prune_tree(tree.left if goes_left else tree.right, constant_slots)


def with_leaf_sum(
    df: DataFrame,
    trees: Sequence[Tree],
    slot_exprs: Sequence[str],
    missing_value: float | None,
    max_sql_splits: int = MAX_SQL_SPLITS,
) -> DataFrame:
    """Add ``LEAF_SUM`` and intermediate columns. ``slot_exprs`` holds the SQL expression for each slot.

    A value that is null or equal to ``missing_value`` follows each split's default branch.
    """
    splits = list(iter_splits(*trees))
    used_exprs = {
        slot: slot_exprs[slot] for slot in sorted({split.slot for split in splits})
    }
    if len(splits) <= max_sql_splits:
        return _sum_in_sql(df, trees, used_exprs, missing_value)
    sums = apply_to_slots(
        lambda slots: [sum(predict_leaf_values(tree, slots) for tree in trees)],
        used_exprs,
        missing_value,
    )
    return df.select("*", sums[0].alias(LEAF_SUM))


def _sum_in_sql(
    df: DataFrame,
    trees: Sequence[Tree],
    slot_exprs: Mapping[int, str],
    missing_value: float | None,
) -> DataFrame:
    def tree_to_sql(tree: Tree) -> str:
        """Convert a tree to nested IFs. Null never satisfies a comparison, so the default branch is the ELSE."""
        if not isinstance(tree, Split):
            return literal(tree)
        threshold = literal(float(np.float32(tree.threshold)))
        left = tree_to_sql(tree.left)
        right = tree_to_sql(tree.right)
        if tree.unknown_goes_left:
            return f"IF(_slot_{tree.slot} >= {threshold}, {right}, {left})"
        return f"IF(_slot_{tree.slot} < {threshold}, {left}, {right})"

    slot_cols = {
        f"_slot_{slot}": f"IF({expr} = {literal(missing_value)}, NULL, double(float({expr})))"
        for slot, expr in slot_exprs.items()
    }
    sum_expr = _balanced_sum(["0D", *map(tree_to_sql, trees)])
    return extend(extend(df, slot_cols, wide=True), {LEAF_SUM: sum_expr}, wide=True)


def _balanced_sum(terms: Sequence[str]) -> str:
    """Build a balanced sum expression. Hundreds of chained additions would overflow the Spark analyzer's stack."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"
