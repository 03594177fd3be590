"""Shared helpers for reading query inputs from a data directory."""

from collections.abc import Callable
from dataclasses import fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import project
from riskloom.operators.cleaning import drop_unlabelled, filter_known_outcomes
from riskloom.operators.history import HistoryTables
from riskloom.operators.splits import SPLIT
from riskloom.operators.tree_ensemble import TreeEnsemble
from riskloom.plans.book import DATASET, Book, ScoreTables
from riskloom.runtime import map_concurrently, run_concurrently
from riskloom.schema import ID, LABEL, SCORE
from riskloom.sources.csv_files import write_csv
from riskloom.sources.models import SERVED_MODEL, load_saved_model
from riskloom.sources.scratch import create_scratch_folder
from riskloom.sources.tables import (
    ParquetTable,
    read_table,
    repartition_if_small,
    table_path,
)
from riskloom.streaming.replay import stream_table
from riskloom.streaming.runner import StreamRunner


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables concurrently."""
    return map_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if small so that expensive per-row operations use all cores."""
    return repartition_if_small(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def read_portfolio(spark: SparkSession, data_dir: str, spread: bool = False) -> Book:
    """Read the train and test applications, repartitioning small tables if ``spread`` is set."""
    reader = partial(read_spread if spread else read_table, spark, data_dir)
    return Book(
        *map_concurrently(spark, reader, ["train_applications", "test_applications"])
    )


def export_portfolio(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Export the train and test applications as CSV and return the output paths."""
    portfolio = read_portfolio(spark, data_dir, spread=True)
    folder = create_scratch_folder(spark)
    train_path = f"{folder}/train.csv"
    test_path = f"{folder}/test.csv"
    run_concurrently(
        spark,
        lambda: write_csv(portfolio.train, train_path),
        lambda: write_csv(portfolio.test, test_path),
    )
    return train_path, test_path


def read_labelled_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training applications that have a label."""
    return drop_unlabelled(read_table(spark, data_dir, "train_applications"))


def read_known_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the repaid or defaulted training applications, partitioned for fitting and scoring."""
    return filter_known_outcomes(read_spread(spark, data_dir, "train_applications"))


def read_history(spark: SparkSession, data_dir: str) -> HistoryTables:
    """Read the six credit-history tables."""
    return HistoryTables(
        *read_tables(spark, data_dir, *(f.name for f in fields(HistoryTables)))
    )


def read_model(
    spark: SparkSession, data_dir: str, name: str = SERVED_MODEL
) -> TreeEnsemble:
    """Load a saved model, defaulting to the served model."""
    return load_saved_model(read_table(spark, data_dir, "saved_models"), name)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the application topic's retained messages."""
    return read_spread(spark, data_dir, "application_messages")


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the retained messages as a stream."""
    path = table_path(data_dir, "application_messages")
    return repartition_if_small(stream_table(spark, path), path)


def stream_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the score log as a stream."""
    return stream_table(spark, table_path(data_dir, "score_log"))


def score_tables(folder: str) -> ScoreTables:
    """Return the train and test score tables under ``folder``."""
    return ScoreTables(
        ParquetTable(f"{folder}/train_scores"), ParquetTable(f"{folder}/test_scores")
    )


def read_stored_scores(
    spark: SparkSession, folder: str, split_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Union the stored train and test scores, assigning each training row a split with ``split_fn``."""
    scores = score_tables(folder).read(spark)
    columns = {ID: f"CAST({ID} AS bigint)", LABEL: LABEL, SPLIT: SPLIT, SCORE: SCORE}
    return project(
        Book(split_fn(scores.train), scores.test).stacked(), [DATASET], columns
    )


def backfill_runner(folder: str) -> StreamRunner:
    """Create a runner that checkpoints under ``folder`` and stops after processing all available data."""
    return StreamRunner(f"{folder}/checkpoint", interval=None)
