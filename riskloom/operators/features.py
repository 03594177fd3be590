"""Fitted features that convert raw columns to numeric values using training set statistics."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import finite_or_default
from riskloom.functions.sql import extend, literal, index_of, quote
from riskloom.operators import statistics
from riskloom.operators.joins import broadcast_if_small

# Use a linear search for up to this many labels, and a hash join for higher cardinalities.
MAX_SEARCHED_LABELS = 100


@dataclass(frozen=True)
class CategoricalFeature:
    """A string column encoded as an index into ``labels``, or ``len(labels)`` for unknown labels.

    Nulls are imputed with ``fill`` if set. Evaluate on the output of :func:`with_feature_inputs`.
    """

    name: str
    labels: Sequence[str] = ()
    fill: str | None = None

    @property
    def label(self) -> str:
        string_expr = f"CAST({quote(self.name)} AS string)"
        return (
            string_expr
            if self.fill is None
            else f"coalesce({string_expr}, {literal(self.fill)})"
        )

    @property
    def position_column(self) -> str | None:
        """The name of the joined label index column for high-cardinality features, otherwise ``None``."""
        return (
            f"_position_of_{self.name}"
            if len(self.labels) > MAX_SEARCHED_LABELS
            else None
        )

    @property
    def value(self) -> str:
        if self.position_column:
            return f"coalesce({quote(self.position_column)}, {len(self.labels)})"
        return index_of(self.labels, self.label)

    @property
    def value_if_absent(self) -> float:
        return float(
            len(self.labels) if self.fill is None else self.labels.index(self.fill)
        )

    @property
    def is_missing(self) -> str:
        return f"({quote(self.name)} IS NULL)"

    @property
    def falls_back(self) -> str:
        return f"({self.is_missing} OR {self.value} = {len(self.labels)})"


@dataclass(frozen=True)
class NumericFeature:
    """A numeric column, imputed with ``fill`` where null or non-finite, then centred and scaled."""

    name: str
    fill: float | None = None
    mean: float = 0.0
    deviation: float = 1.0

    @property
    def value(self) -> str:
        imputed_expr = finite_or_default(quote(self.name), self.fill)
        if (self.mean, self.deviation) == (0.0, 1.0):
            return imputed_expr
        return f"(({imputed_expr} - {literal(self.mean)}) / {literal(self.deviation)})"

    @property
    def value_if_absent(self) -> float | None:
        return None if self.fill is None else (self.fill - self.mean) / self.deviation

    @property
    def is_missing(self) -> str:
        return f"({finite_or_default(quote(self.name))} IS NULL)"

    @property
    def falls_back(self) -> str:
        return self.is_missing


Feature = CategoricalFeature | NumericFeature


def fit_frequency_index(
    rows: DataFrame, names: Sequence[str]
) -> list[CategoricalFeature]:
    """Index each categorical column's labels by descending frequency."""
    labels = statistics.labels_by_frequency(rows, names)
    return [CategoricalFeature(name, labels[name]) for name in names]


def fit_mode_fill(rows: DataFrame, names: Sequence[str]) -> list[CategoricalFeature]:
    """Fit mode imputation for each categorical column without collecting its other labels."""
    return [
        CategoricalFeature(name, fill=mode)
        for name, mode in statistics.compute_modes(rows, names).items()
    ]


def fit_sorted_index(rows: DataFrame, names: Sequence[str]) -> list[CategoricalFeature]:
    """Index each categorical column's labels in byte order, imputing nulls with the mode."""
    return [
        CategoricalFeature(
            feature.name, sorted(feature.labels), next(iter(feature.labels), None)
        )
        for feature in fit_frequency_index(rows, names)
    ]


def fit_median_fill(rows: DataFrame, names: Sequence[str]) -> list[NumericFeature]:
    """Fit approximate median imputation for each numeric column."""
    medians = statistics.compute_approx_medians(rows, names)
    return [NumericFeature(name, medians[name]) for name in names]


def fit_standard_scale(rows: DataFrame, names: Sequence[str]) -> list[NumericFeature]:
    """Fit exact median imputation, then standardization to mean 0 and population standard deviation 1."""
    imputed_features = [
        NumericFeature(name, median)
        for name, median in statistics.exact_medians(rows, names).items()
    ]
    moments = statistics.means_and_deviations(
        rows, get_value_expressions(f for f in imputed_features if f.fill is not None)
    )
    scaled_features = []
    for feature in imputed_features:
        mean, stddev = moments.get(feature.name, (0.0, 1.0))
        scaled_features.append(replace(feature, mean=mean, deviation=stddev))
    return scaled_features


def get_value_expressions(
    features: Iterable[Feature], suffix: str = ""
) -> dict[str, str]:
    """Return each feature's SQL value expression, keyed by column name."""
    return {feature.name + suffix: feature.value for feature in features}


def find_missing_columns(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names missing from the DataFrame, ignoring case."""
    existing_columns = {name.lower() for name in rows.columns}
    return [name for name in names if name.lower() not in existing_columns]


def add_missing_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add each missing column as nulls, which features treat as missing values."""
    missing_columns = find_missing_columns(rows, names)
    return (
        extend(rows, dict.fromkeys(missing_columns, "NULL"))
        if missing_columns
        else rows
    )


def with_feature_inputs(rows: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Add the missing columns and joined label indices that features need to a batch or streaming DataFrame."""
    rows = add_missing_columns(rows, (feature.name for feature in features))
    for feature in features:
        if isinstance(feature, CategoricalFeature) and feature.position_column:
            label_indices = pa.array(range(len(feature.labels)), pa.int32())
            lookup_table = pa.table(
                {"_label": list(feature.labels), feature.position_column: label_indices}
            )
            lookup_df = broadcast_if_small(
                rows.sparkSession.createDataFrame(lookup_table), len(label_indices)
            )
            rows = rows.join(
                lookup_df, F.expr(feature.label) == lookup_df["_label"], "left"
            ).drop(lookup_df["_label"])
    return rows
