"""The append-only score log and the stores that hold the latest score per applicant."""

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import create_literal_table, project
from riskloom.functions.times import format_iso_time
from riskloom.operators.joins import filter_by_keys
from riskloom.operators.ordering import last_per_key
from riskloom.operators.score_cells import (
    CELLS,
    decode_score_cells,
    encode_score_cells,
    parse_score_cells,
)
from riskloom.schema import ARRIVAL_ORDER, ID, SCORE, SCORE_FIELDS, Schema
from riskloom.sources.files import SharedPath
from riskloom.sources.key_value import (
    ROWS_PER_REQUEST,
    Connection,
    deliver_puts,
    fetch_cells,
)
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import MicroBatch, ParquetLog, Table


class ScoreSource(Protocol):
    """A score lookup that returns one row per ID, containing the ID, the score and ``ts_text``.

    ``applicants`` is a single ID or a DataFrame of IDs.
    """

    def scores(self, spark: SparkSession, applicants: int | DataFrame) -> DataFrame: ...


def to_id_dataframe(spark: SparkSession, applicants: int | DataFrame) -> DataFrame:
    """Wrap a single ID in a DataFrame, or return a DataFrame of IDs unchanged."""
    return (
        create_literal_table(spark, {ID: "bigint"}, [[applicants]])
        if isinstance(applicants, int)
        else applicants
    )


def score_log(path: str, origin: Schema = ARRIVAL_ORDER) -> ParquetLog:
    """Return an append-only score log that includes the provenance columns in ``origin``."""
    return ParquetLog(path, {**origin, **SCORE_FIELDS})


class ScoreStore(KeyedTable):
    """Stores each applicant's latest score by ``order`` in Parquet, even if batches arrive out of order."""

    def __init__(self, path: str, order: Schema = ARRIVAL_ORDER):
        super().__init__(path, {**SCORE_FIELDS, **order}, [ID], list(order))

    def load(self, scores_df: DataFrame) -> None:
        """Import scores from a previous store. Any score with non-null ordering columns supersedes them."""
        self.upsert(project(scores_df, SCORE_FIELDS, dict.fromkeys(self.order, "NULL")))

    def scores(self, spark: SparkSession, applicants: int | DataFrame) -> DataFrame:
        if not SharedPath(spark, self.path).exists():
            raise FileNotFoundError(f"there is no score store at {self.path}")
        scores_df = self.read_keys(
            to_id_dataframe(spark, applicants), _count_applicants(applicants)
        )
        return project(scores_df, [ID, SCORE], {"ts_text": format_iso_time("ts")})


@dataclass(frozen=True)
class CellStore:
    """Stores the latest scores as string cells in an external, last-write-wins key-value store.

    Tasks can finish in any order, so each batch is first deduplicated to one put per applicant.
    """

    connect: Callable[[], Connection]
    order: Schema = field(default_factory=lambda: ARRIVAL_ORDER)
    batch_size: int = ROWS_PER_REQUEST

    def upsert(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        latest_df = last_per_key(
            df.select(*SCORE_FIELDS, *self.order), [ID], list(self.order)
        )
        deliver_puts(
            encode_score_cells(latest_df),
            CELLS,
            self.connect,
            batch_size=self.batch_size,
        )

    def scores(self, spark: SparkSession, applicants: int | DataFrame) -> DataFrame:
        keys_df = _row_keys(spark, applicants).distinct()
        return parse_score_cells(
            fetch_cells(keys_df, CELLS, self.connect, self.batch_size)
        )


@dataclass(frozen=True)
class CellExport:
    """A score source backed by a table export of a key-value store, with one row per cell version."""

    table: Table

    def scores(self, spark: SparkSession, applicants: int | DataFrame) -> DataFrame:
        keys_df = _row_keys(spark, applicants)
        return decode_score_cells(
            filter_by_keys(
                self.table.read(spark),
                keys_df,
                "row_key",
                _count_applicants(applicants),
            )
        )


def _count_applicants(applicants: int | DataFrame) -> int:
    return 1 if isinstance(applicants, int) else applicants.count()


def _row_keys(spark: SparkSession, applicants: int | DataFrame) -> DataFrame:
    return project(
        to_id_dataframe(spark, applicants), [], {"row_key": f"CAST({ID} AS string)"}
    )
