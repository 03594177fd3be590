"""Queries for loading, cleaning and splitting the application tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import array, literal, project
from riskloom.operators import cleaning, splits
from riskloom.plans.book import Book
from riskloom.queries.inputs import (
    export_portfolio,
    read_labelled_applications,
    read_portfolio,
)
from riskloom.runtime import map_concurrently
from riskloom.schema import ID, LABEL
from riskloom.sources.csv_files import read_csv
from riskloom.sources.tables import read_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip both application tables through CSV and profile the resulting columns."""

    def profile_csv(path: str) -> DataFrame:
        return cleaning.describe_columns(read_csv(spark, path, multiline=True))

    return Book(
        *map_concurrently(spark, profile_csv, export_portfolio(spark, data_dir))
    ).stacked()


def sanitize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report original and sanitized column names for both tables, with non-null counts after renaming."""
    portfolio = read_portfolio(spark, data_dir)
    train, mapping = cleaning.sanitize_columns(portfolio.train)
    test = cleaning.apply_column_mapping(portfolio.test, mapping)

    def summarize_renames(original: DataFrame, renamed: DataFrame) -> DataFrame:
        columns = {
            "old_name": f"element_at({array(map(literal, original.columns))}, ordinal)",
            "new_name": "column_name",
            "non_null_count": "non_null_count",
        }
        return project(cleaning.count_non_nulls(renamed), ["ordinal"], columns)

    return Book(
        summarize_renames(portfolio.train, train),
        summarize_renames(portfolio.test, test),
    ).stacked()


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which training columns are used as features, along with their completeness."""
    return cleaning.profile_features(read_table(spark, data_dir, "train_applications"))


def clean_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast numeric features of labelled applications to double, replacing NaN and infinities with null."""
    labelled = read_labelled_applications(spark, data_dir)
    return cleaning.clean_features(labelled, cleaning.APPLICATION_FEATURES)


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random split of the labelled applications, approximately 80/20."""
    return splits.random_split(_read_labels(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly hold out exactly 20% of each class."""
    return splits.stratified_split(_read_labels(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to three cross-validation folds with equal class proportions."""
    return splits.stratified_folds(_read_labels(spark, data_dir))


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add sample weights that give defaults (the minority class) and repaid loans equal total weight."""
    return splits.with_balanced_weights(_read_labels(spark, data_dir))


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labelled_applications(spark, data_dir).select(ID, LABEL)
