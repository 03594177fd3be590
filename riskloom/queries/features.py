"""Preprocessing queries that fit on labelled applications and transform test applications."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import array, literal, project
from riskloom.operators import features, statistics
from riskloom.operators.cleaning import APPLICATION_FEATURES, drop_unlabelled
from riskloom.operators.encoding import (
    VECTOR_COLUMN,
    EncodingStrategy,
    fit_encoding,
    inspect_vectors,
    derive_encoding,
)
from riskloom.operators.features import NumericFeature, get_value_expressions
from riskloom.operators.label_index import index_labels
from riskloom.queries.inputs import read_labelled_applications, read_portfolio
from riskloom.schema import CATEGORIES, ID, NUMERICS


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index categorical columns by training frequency, with null and unseen labels last."""
    train, test = _load_train_and_test(spark, data_dir)
    return index_labels(train, test, ID, CATEGORIES)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric columns with the approximate training median and count missing values per row."""
    train, test = _load_train_and_test(spark, data_dir)
    numeric_features = features.fit_median_fill(train, NUMERICS)
    missing_count = " + ".join(
        f"CAST({feature.is_missing} AS int)" for feature in numeric_features
    )
    return project(
        test,
        [ID],
        {
            "missing_count": missing_count,
            **get_value_expressions(numeric_features, "_imp"),
        },
        wide=True,
    )


def mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls in categorical columns with the training mode."""
    train, test = _load_train_and_test(spark, data_dir)
    categorical_features = features.fit_mode_fill(train, CATEGORIES)
    return project(
        test, [ID], {feature.name: feature.label for feature in categorical_features}
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric columns with the exact median and standardize them, using training statistics."""
    train, test = _load_train_and_test(spark, data_dir)
    return project(
        test,
        [ID],
        get_value_expressions(features.fit_standard_scale(train, NUMERICS), "_z"),
        wide=True,
    )


def vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's category codes for slots with at most 32 distinct training values."""
    train = read_labelled_applications(spark, data_dir)
    categorical_features = features.fit_frequency_index(
        train, statistics.get_low_cardinality_columns(train, CATEGORIES)
    )
    return statistics.build_value_codes(
        train,
        get_value_expressions([*categorical_features, *map(NumericFeature, NUMERICS)]),
    )


def linear_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's feature vectors as one row per application and feature."""
    return _build_feature_vectors(spark, data_dir, EncodingStrategy.LINEAR)


def scaled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned models' feature vectors as one row per application and feature."""
    return _build_feature_vectors(spark, data_dir, EncodingStrategy.SCALED).drop(
        "fallback"
    )


def tree_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare boosted-tree and random forest feature vectors, one row per application and feature."""
    train, test = _load_train_and_test(spark, data_dir)
    boosted_encoding = fit_encoding(
        train, APPLICATION_FEATURES, EncodingStrategy.BOOSTED
    )
    forest_encoding = derive_encoding(boosted_encoding, EncodingStrategy.FOREST, train)
    encoded = forest_encoding.encode(
        boosted_encoding.encode(test, "_boosted"), "_forest"
    )
    slots = inspect_vectors(
        encoded, boosted_encoding, ID, {"boosted_value": "_boosted", "coded": "_forest"}
    )
    forest_columns = {
        "categorical": f"array_contains({array(map(literal, forest_encoding.codes))}, feature)",
        "forest_value": "coded",
    }
    return project(
        slots, [ID, "feature", "slot", "boosted_value", "fallback"], forest_columns
    )


def _build_feature_vectors(
    spark: SparkSession, data_dir: str, recipe: EncodingStrategy
) -> DataFrame:
    train, test = _load_train_and_test(spark, data_dir)
    encoding = fit_encoding(train, APPLICATION_FEATURES, recipe)
    return inspect_vectors(
        encoding.encode(test), encoding, ID, {"slot_value": VECTOR_COLUMN}
    )


def _load_train_and_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    portfolio = read_portfolio(spark, data_dir)
    return drop_unlabelled(portfolio.train), portfolio.test
