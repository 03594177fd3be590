"""Queries on stored scores: the key-value store, lookups, risk bands and portfolio views."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.numbers import finite_or_default, parse_decimal
from riskloom.functions.sql import literal, project
from riskloom.operators import portfolio, score_cells, scores
from riskloom.plans.book import DATASET, preview, train_scores
from riskloom.plans.serving import look_up_scores
from riskloom.queries.inputs import read_portfolio, read_tables
from riskloom.schema import ID
from riskloom.sources.key_value import JournalConnection, deliver_puts, read_journal
from riskloom.sources.score_stores import CellExport
from riskloom.sources.scratch import create_scratch_folder
from riskloom.sources.tables import ParquetTable, read_table, table_path


def decode_score_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the key-value store's versioned string cells into a typed score table."""
    return score_cells.decode_score_cells(read_table(spark, data_dir, "score_cells"))


def encode_score_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each logged score as a key-value put and return the puts recorded in the journal."""
    folder = create_scratch_folder(spark)
    puts = score_cells.encode_score_cells(
        read_table(spark, data_dir, "score_log"), ["log_seq"]
    )
    deliver_puts(
        puts, score_cells.CELLS, partial(JournalConnection, folder), sequence="log_seq"
    )
    score_text, ts_text = (
        f"CAST(cells[CAST({literal(cell)} AS binary)] AS string)"
        for cell in (score_cells.SCORE_CELL, score_cells.TIME_CELL)
    )
    output_columns = {
        "log_seq": "sequence",
        "row_key": "CAST(row_key AS string)",
        "score_text": score_text,
        "score_value": finite_or_default(parse_decimal(score_text)),
        "ts_text": ts_text,
    }
    return project(read_journal(spark, folder), [], output_columns)


def scan_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the first five rows of the key-value store in row key order."""
    return score_cells.scan_rows(read_table(spark, data_dir, "score_cells"))


def score_lookup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each applicant's stored score, band, percentage and timestamp, flagging misses."""
    store = CellExport(ParquetTable(table_path(data_dir, "score_cells")))
    return look_up_scores(spark, store, read_portfolio(spark, data_dir).stacked())


def preview_scores(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Overwrite the train score table at ``destination`` and return its first 20 rows."""
    train, log = read_tables(spark, data_dir, "train_applications", "score_log")
    table = ParquetTable(destination or f"{create_scratch_folder(spark)}/train_scores")
    table.overwrite(train_scores(train.join(scores.get_latest_scores(log), ID)))
    return preview(spark, table)


def risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged score with its risk band, severity and advice."""
    return scores.with_risk_bands(
        read_table(spark, data_dir, "score_log"), ["log_seq", ID]
    )


def risk_band_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate applicants, credit and expected defaulted credit by dataset and latest risk band."""
    latest_scores = scores.get_latest_scores(read_table(spark, data_dir, "score_log"))
    return portfolio.band_exposure(
        read_portfolio(spark, data_dir).stacked(), latest_scores, DATASET
    )


def risk_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk band migration from the key-value store's scores to the latest logged scores."""
    cells, log = read_tables(spark, data_dir, "score_cells", "score_log")
    return portfolio.band_migration(
        score_cells.decode_score_cells(cells), scores.get_latest_scores(log)
    )


def top_risk_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a review queue of the 100 new applications with the highest latest scores."""
    applications, log = read_tables(spark, data_dir, "test_applications", "score_log")
    return scores.build_review_queue(applications, scores.get_latest_scores(log))


def daily_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper quantiles of each day's scores."""
    return portfolio.daily_quantiles(read_table(spark, data_dir, "score_log"))


def daily_distinct_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily and cumulative distinct counts of scored applicants."""
    return portfolio.daily_applicants(read_table(spark, data_dir, "score_log"))
