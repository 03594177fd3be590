"""Encode raw applications as feature vectors for each model family.

========  ===============================================================================
linear    one-hot categoricals with an unknown-label slot, then median-imputed numerics
boosted   one slot per feature: category indices, then median-imputed numerics
forest    the boosted layout, with low-cardinality slots indexed and marked categorical
scaled    standardized numerics, then mode-imputed one-hot categoricals (zeros if unseen)
========  ===============================================================================
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from enum import StrEnum
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import (
    array,
    without_whole_stage_codegen,
    extend,
    literal,
    index_of,
    quote,
    struct,
)
from riskloom.operators import features, statistics
from riskloom.operators.cleaning import FeatureColumns
from riskloom.operators.features import CategoricalFeature, Feature, NumericFeature
from riskloom.runtime import run_concurrently

VECTOR_COLUMN = "_features"

_LAYOUT_TYPE = (
    "array<struct<feature: string, ordinal: int, first_slot: int, one_hot_slots: int>>"
)


class EncodingStrategy(StrEnum):
    """Feature vector layouts, as described in the module docstring."""

    LINEAR = "linear"
    BOOSTED = "boosted"
    FOREST = "forest"
    SCALED = "scaled"


@dataclass(frozen=True)
class Encoding:
    """Fitted features and their vector layout. ``codes`` lists the distinct values of each indexed slot."""

    recipe: EncodingStrategy
    categories: Sequence[CategoricalFeature]
    numbers: Sequence[NumericFeature]
    codes: Mapping[str, Sequence[float]] = field(default_factory=dict)

    @property
    def features(self) -> list[Feature]:
        """The features in vector order."""
        if self.recipe is EncodingStrategy.SCALED:
            return [*self.numbers, *self.categories]
        return [*self.categories, *self.numbers]

    def is_one_hot(self, feature: Feature) -> bool:
        return isinstance(feature, CategoricalFeature) and self.recipe in (
            EncodingStrategy.LINEAR,
            EncodingStrategy.SCALED,
        )

    def width_of(self, feature: Feature) -> int:
        if not self.is_one_hot(feature):
            return 1
        return len(feature.labels) + (self.recipe is EncodingStrategy.LINEAR)

    def trainable(self) -> "Encoding":
        """Return this encoding, or raise ``ValueError`` if it has no features to train on."""
        if not self.features:
            raise ValueError("no feature has a usable value in the training rows")
        return self

    def encode(self, df: DataFrame, output_column: str = VECTOR_COLUMN) -> DataFrame:
        """Add a feature vector to a batch or streaming DataFrame. Missing columns are treated as null."""
        input_df = features.with_feature_inputs(df, self.features)
        if any(map(self.is_one_hot, self.features)):
            encoded_df = self._with_one_hot_vector(input_df, output_column)
        else:
            encoded_df = input_df.select(
                "*", self._dense_vector(self.features, output_column)
            )
        return encoded_df.selectExpr(*map(quote, df.columns), quote(output_column))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Encoding":
        payload = json.loads(text)
        return cls(
            EncodingStrategy(payload["recipe"]),
            [CategoricalFeature(**params) for params in payload["categories"]],
            [NumericFeature(**params) for params in payload["numbers"]],
            payload["codes"],
        )

    def _dense_vector(
        self, input_features: Sequence[Feature], output_column: str
    ) -> Column:
        """Build a dense vector with one slot per feature and MLlib metadata marking categorical slots."""
        value_exprs = []
        attributes: dict[str, list[dict]] = {}
        for slot, feature in enumerate(input_features):
            value_expr = feature.value
            attribute_type = "numeric"
            attribute = {"idx": slot, "name": feature.name}
            if known_values := self.codes.get(feature.name):
                value_expr = index_of(known_values, f"CAST({value_expr} AS double)")
                attribute_type = "nominal"
                attribute["num_vals"] = max(2, len(known_values))
            value_exprs.append(f"CAST({value_expr} AS double)")
            attributes.setdefault(attribute_type, []).append(attribute)
        metadata = {"ml_attr": {"attrs": attributes, "num_attrs": len(input_features)}}
        array_expr = without_whole_stage_codegen(
            f"CAST({array(value_exprs)} AS array<double>)"
        )
        return array_to_vector(F.expr(array_expr)).alias(
            output_column, metadata=metadata
        )

    def _with_one_hot_vector(self, df: DataFrame, output_column: str) -> DataFrame:
        index_columns = [f"_index_{slot}" for slot in range(len(self.categories))]
        one_hot_columns = [f"_one_hot_{slot}" for slot in range(len(self.categories))]
        numeric_columns = ["_numbers"] if self.numbers else []
        columns = [self._dense_vector(self.numbers, name) for name in numeric_columns]
        for name, feature in zip(index_columns, self.categories):
            metadata = {
                "ml_attr": {"type": "nominal", "num_vals": len(feature.labels) + 1}
            }
            columns.append(F.expr(feature.value).alias(name, metadata=metadata))
        indexed_df = df.select("*", *columns)

        # The last index is the unknown label. Category sizes come from the metadata, so fit() scans no data.
        is_scaled = self.recipe is EncodingStrategy.SCALED
        encoder = OneHotEncoder(
            inputCols=index_columns, outputCols=one_hot_columns, dropLast=is_scaled
        ).fit(indexed_df)
        input_columns = (
            [*numeric_columns, *one_hot_columns]
            if is_scaled
            else [*one_hot_columns, *numeric_columns]
        )
        return VectorAssembler(
            inputCols=input_columns, outputCol=output_column
        ).transform(encoder.transform(indexed_df))


class FeatureEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """ML pipeline stage wrapping an :class:`Encoding`, so cleaning and statistics are saved with the model."""

    encodingJson = Param(
        Params._dummy(), "encodingJson", "the encoding", TypeConverters.toString
    )

    def __init__(self, encoding: Encoding | None = None):
        super().__init__()
        if encoding:
            self._set(encodingJson=encoding.to_json())

    def encoding(self) -> Encoding:
        return Encoding.from_json(self.getOrDefault(self.encodingJson))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.encoding().encode(dataset)


def fit_encoding(
    df: DataFrame, columns: FeatureColumns, strategy: EncodingStrategy
) -> Encoding:
    """Fit an encoding for the given strategy, excluding columns with no usable values."""
    is_scaled = strategy is EncodingStrategy.SCALED
    fit_categoricals = (
        features.fit_sorted_index if is_scaled else features.fit_frequency_index
    )
    fit_numerics = (
        features.fit_standard_scale if is_scaled else features.fit_median_fill
    )
    categoricals, numerics = run_concurrently(
        df.sparkSession,
        lambda: [f for f in fit_categoricals(df, columns.categories) if f.labels],
        lambda: [f for f in fit_numerics(df, columns.numerics) if f.fill is not None],
    )
    if is_scaled:
        return Encoding(strategy, categoricals, numerics)
    return derive_encoding(
        Encoding(EncodingStrategy.BOOSTED, categoricals, numerics), strategy, df
    )


def scaled_encoding(
    labels: Mapping[str, Sequence[str]],
    medians: Mapping[str, float],
    moments: Mapping[str, tuple[float, float]],
) -> Encoding:
    """Build a scaled encoding from precomputed frequency-ordered labels, medians and (mean, stddev) pairs."""
    return Encoding(
        EncodingStrategy.SCALED,
        [
            CategoricalFeature(name, sorted(values), values[0])
            for name, values in labels.items()
            if values
        ],
        [
            NumericFeature(name, median, *moments[name])
            for name, median in medians.items()
        ],
    )


def make_scaled_slot_encoder(
    encoding: Encoding,
) -> Callable[[Sequence[pa.Array]], tuple[pa.Array, pa.Array]]:
    """Build a function that applies the scaled encoding inside a task without materializing vectors.

    It takes the cleaned feature columns in vector order and returns each row's slot indices and values.
    """
    numeric_params = [
        (feature.fill, feature.mean, feature.deviation) for feature in encoding.numbers
    ]
    categorical_params = [
        (feature.fill, pa.array(feature.labels)) for feature in encoding.categories
    ]
    first_slots = np.cumsum(
        [0, *map(encoding.width_of, encoding.features)], dtype=np.int32
    )[:-1]

    def encode(columns: Sequence[pa.Array]) -> tuple[pa.Array, pa.Array]:
        slots = np.repeat(first_slots[:, None], len(columns[0]), axis=1)
        values = np.empty(slots.shape)
        for index, (fill_value, mean, stddev) in enumerate(numeric_params):
            values[index] = (
                columns[index].fill_null(fill_value).to_numpy() - mean
            ) / stddev
        for index, (fill_value, labels) in enumerate(
            categorical_params, len(numeric_params)
        ):
            label_indices = (
                pc.index_in(columns[index].fill_null(fill_value), labels)
                .fill_null(-1)
                .to_numpy()
            )
            slots[index] += np.maximum(label_indices, 0)
            values[index] = label_indices >= 0
        offsets = np.arange(0, slots.size + 1, len(columns), dtype=np.int32)
        return tuple(
            pa.ListArray.from_arrays(offsets, matrix.T.ravel())
            for matrix in (slots, values)
        )

    return encode


def derive_encoding(
    boosted_encoding: Encoding, strategy: EncodingStrategy, df: DataFrame
) -> Encoding:
    """Derive the linear or forest encoding from the boosted encoding, reusing its statistics."""
    if strategy is EncodingStrategy.SCALED:
        raise ValueError("the scaled recipe has statistics of its own")
    codes = {}
    if strategy is EncodingStrategy.FOREST:
        low_cardinality = [
            c
            for c in boosted_encoding.categories
            if len(c.labels) <= statistics.MAX_CODED_VALUES
        ]
        codes = statistics.collect_coded_values(
            df,
            features.get_value_expressions(
                [*low_cardinality, *boosted_encoding.numbers]
            ),
        )
    return replace(boosted_encoding, recipe=strategy, codes=codes)


def inspect_vectors(
    df: DataFrame,
    encoding: Encoding,
    key_column: str,
    vector_columns: Mapping[str, str],
) -> DataFrame:
    """Explode feature vectors to one row per feature for inspecting model inputs.

    ``vector_columns`` maps output names to vector columns, all of which must use the encoding's layout.
    The output also includes ``slot`` (null if no one-hot slot is set), ``fallback`` and ``width``.
    """
    widths = [encoding.width_of(feature) for feature in encoding.features]
    layout_expr = array(
        struct(
            {
                "feature": literal(feature.name),
                "ordinal": literal(ordinal),
                "first_slot": literal(end - width),
                "one_hot_slots": literal(width if encoding.is_one_hot(feature) else 0),
            }
        )
        for ordinal, (feature, width, end) in enumerate(
            zip(encoding.features, widths, accumulate(widths))
        )
    )
    fallbacks_expr = f"CAST({array(feature.falls_back for feature in encoding.features)} AS array<boolean>)"
    # Keep vectors sparse so the per-row cost does not grow with label cardinality.
    unwrapped_df = features.with_feature_inputs(df, encoding.features).select(
        key_column,
        F.expr(without_whole_stage_codegen(fallbacks_expr)).alias("fallbacks"),
        *(F.unwrap_udt(vector).alias(vector) for vector in vector_columns.values()),
    )

    def build_indices_expr(vector: str) -> str:
        return f"coalesce({vector}.indices, sequence(0, size({vector}.values) - 1))"

    first_vector = next(iter(vector_columns.values()))
    is_set = f"slot - first_slot BETWEEN 0 AND one_hot_slots - 1 AND {first_vector}.values[at] = 1"
    slot_expr = f"IF(one_hot_slots = 0, first_slot, get(filter({build_indices_expr(first_vector)}, (slot, at) -> {is_set}), 0))"
    exploded_df = extend(
        unwrapped_df.selectExpr("*", f"inline(CAST({layout_expr} AS {_LAYOUT_TYPE}))"),
        {"slot": slot_expr},
    )
    return exploded_df.selectExpr(
        key_column,
        "feature",
        "slot",
        *(
            f"coalesce(get({vector}.values, int(array_position({build_indices_expr(vector)}, slot)) - 1), 0D) AS {name}"
            for name, vector in vector_columns.items()
        ),
        "fallbacks[ordinal] AS fallback",
        f"coalesce({first_vector}.size, size({first_vector}.values)) AS width",
    )
