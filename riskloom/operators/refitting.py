"""Refit a model with fixed hyperparameters over an expanding training window."""

import math
from collections.abc import Iterator

import numpy as np

from riskloom.functions.sql import aggregate
from riskloom.operators.classifiers import FittedModel
from riskloom.operators.cleaning import FeatureColumns
from riskloom.operators.encoding import Encoding, scaled_encoding
from riskloom.operators.families import Point
from riskloom.operators.logistic import MAX_NEWTON_SLOTS, NewtonLogistic
from riskloom.operators.subsets import Subsets
from riskloom.operators.tuning import check_grids, fit_point
from riskloom.runtime import map_concurrently, run_concurrently
from riskloom.schema import LABEL

_INTERCEPT_KEY = ()


def fit_point_on_subsets(
    subsets: Subsets, columns: FeatureColumns, family: str, params: Point
) -> Iterator[FittedModel]:
    """Yield the :func:`fit_point` model for each subset.

    Each subset must be cleaned, contain both classes and have string-typed categorical columns.

    Regularized logistic regression has a unique optimum regardless of partitioning or initialization,
    so its fits skip repartitioning and each warm-starts from the previous coefficients.
    """
    check_grids({family: [params]})
    spark = subsets.rows.sparkSession

    def fit_from_scratch(subset_index: int) -> FittedModel:
        return fit_point(
            subsets.rows.filter(subsets.holds(subset_index)), columns, family, params
        )

    if family != "logistic" or not 0 < params["c"] < math.inf:
        yield from map_concurrently(
            spark, fit_from_scratch, range(len(subsets.members))
        )
        return

    count_exprs = {"sizes": f"array(count_if({LABEL} = 0), count_if({LABEL} = 1))"}
    labels, medians, counts_by_part = run_concurrently(
        spark,
        lambda: subsets.labels_by_frequency(columns.categories),
        lambda: subsets.exact_medians(columns.numerics),
        lambda: dict(aggregate(subsets.rows, [subsets.part], count_exprs).collect()),
    )
    encodings = map(
        scaled_encoding, labels, medians, subsets.means_and_deviations(medians)
    )
    previous_coefs: dict[tuple[str, ...], float] = {}
    for subset_index, encoding in enumerate(encodings):
        slots = _slot_names(encoding.trainable())
        if len(slots) > MAX_NEWTON_SLOTS:
            yield from map_concurrently(
                spark, fit_from_scratch, range(subset_index, len(subsets.members))
            )
            return
        class_counts = np.sum(
            [counts_by_part[part] for part in subsets.members[subset_index]], axis=0
        )
        train_df = subsets.rows.filter(subsets.holds(subset_index))
        solver = NewtonLogistic.of_columns(
            train_df, encoding, class_counts.sum() / (2 * class_counts)
        )
        initial_coefs = np.array(
            [previous_coefs.get(slot, 0.0) for slot in (*slots, _INTERCEPT_KEY)]
        )
        classifier = solver.fit_from(initial_coefs, params["c"], class_counts.sum())
        previous_coefs = dict(zip(slots, classifier.coefficients.toArray())) | {
            _INTERCEPT_KEY: classifier.intercept
        }
        yield FittedModel.of(family, encoding, classifier)


def _slot_names(encoding: Encoding) -> list[tuple[str, ...]]:
    numeric_slots = [(feature.name,) for feature in encoding.numbers]
    return numeric_slots + [
        (category.name, label)
        for category in encoding.categories
        for label in category.labels
    ]
