"""Batch tables and append-only streaming logs, backed by Parquet or JDBC."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import (
    conform_to_schema,
    to_ddl,
    extend,
    literal,
    create_literal_table,
)
from riskloom.schema import ID, Schema
from riskloom.sources.files import MARK_SUCCESS, STRICT_READ, SUCCESS_MARKER, SharedPath

_MIN_ROWS_PER_TASK = 5000
_MIN_BYTES_PER_TASK = 256 * 1024
_MIN_SCAN_SPLIT_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class MicroBatch:
    """Metadata for one micro-batch. ``stream_id`` is stable for the lifetime of the stream's checkpoint.

    Only the first batch after a start can be a replay of a batch interrupted by a crash.
    """

    stream_id: str
    batch_id: int
    row_count: int
    first_since_start: bool = True

    @property
    def tasks(self) -> int:
        """Target number of tasks (and output files), based on row count rather than shuffle partitions."""
        return max(1, math.ceil(self.row_count / _MIN_ROWS_PER_TASK))


class Table(Protocol):
    """A batch sink that supports full overwrites and plain inserts."""

    def overwrite(self, rows: DataFrame) -> None: ...

    def insert(self, rows: DataFrame) -> None: ...

    def read(self, spark: SparkSession) -> DataFrame: ...


class Log(Protocol):
    """An idempotent sink that stores each micro-batch once, even if it is replayed."""

    def append(self, rows: DataFrame, batch: MicroBatch) -> None: ...

    def read(self, spark: SparkSession) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetTable:
    """A table stored as a Parquet file or directory."""

    path: str

    def overwrite(self, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(self.path)

    def insert(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.options(**STRICT_READ).parquet(self.path)


@dataclass(frozen=True)
class ParquetLog:
    """A log partitioned by ``stream_id`` and ``batch_id``.

    Batch IDs restart at 0 when a stream uses a new checkpoint. The stream ID prevents those
    batches from being mistaken for replays.
    """

    path: str
    schema: Schema

    def append(self, rows: DataFrame, batch: MicroBatch) -> None:
        batch_dir = f"{self.path}/stream_id={batch.stream_id}/batch_id={batch.batch_id}"
        marker_path = f"{batch_dir}/{SUCCESS_MARKER}"
        if (
            batch.first_since_start
            and SharedPath(rows.sparkSession, marker_path).exists()
        ):
            return
        conform_to_schema(rows, self.schema).write.options(**MARK_SUCCESS).mode(
            "overwrite"
        ).parquet(batch_dir)

    def read(self, spark: SparkSession) -> DataFrame:
        schema = {**self.schema, "stream_id": "string", "batch_id": "bigint"}
        if not SharedPath(spark, self.path).exists():
            return create_literal_table(spark, schema)
        return (
            spark.read.schema(to_ddl(schema)).options(**STRICT_READ).parquet(self.path)
        )


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table that implements both :class:`Table` and :class:`Log`.

    ``options`` are Spark's JDBC options, such as ``user``, ``password``, ``driver`` and ``batchsize``.
    ``connections`` limits concurrent connections, so a large cluster does not open one per task.
    """

    url: str = field(repr=False)
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 32

    def overwrite(self, rows: DataFrame) -> None:
        self._write(rows, "overwrite")

    def insert(self, rows: DataFrame) -> None:
        self._write(rows, "append")

    def append(self, rows: DataFrame, batch: MicroBatch) -> None:
        """Append a micro-batch. Tasks commit independently, so a replay inserts only the missing rows."""
        batch_columns = {
            "stream_id": literal(batch.stream_id),
            "batch_id": f"{batch.batch_id}L",
        }
        rows = extend(rows, batch_columns)
        column_types = {"createTableColumnTypes": "stream_id VARCHAR(64)"}
        if batch.first_since_start:
            self._write(rows.limit(0), "append", **column_types)
            batch_filter = " AND ".join(
                f"{name} = {value}" for name, value in batch_columns.items()
            )
            existing_df = self.read(rows.sparkSession).filter(batch_filter)
            rows = rows.exceptAll(conform_to_schema(existing_df, dict(rows.dtypes)))
        self._write(rows, "append", **column_types)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, in parallel if it has an integer ID column to partition on."""
        options = {"preferTimestampNTZ": "true", **self.options}
        df = spark.read.jdbc(self.url, self.name, properties=options)
        id_column = next(
            (
                col
                for col, dtype in df.dtypes
                if col.lower() == ID and dtype.endswith("int")
            ),
            None,
        )
        if id_column is None:
            return df
        dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )
        quoted_id = dialect.quoteIdentifier(id_column)
        bounds_query = f"(SELECT min({quoted_id}) AS lowest, max({quoted_id}) AS highest FROM {self.name}) bounds"
        min_id, max_id = spark.read.jdbc(
            self.url, bounds_query, properties=options
        ).first()
        if min_id is None:
            return df
        return spark.read.jdbc(
            self.url,
            self.name,
            id_column,
            min_id,
            max_id,
            self.connections,
            None,
            options,
        )

    def _write(self, rows: DataFrame, mode: str, **defaults: str) -> None:
        options = {"numPartitions": str(self.connections), **defaults, **self.options}
        rows.write.jdbc(self.url, self.name, mode, options)


@dataclass(frozen=True)
class ExistingTable:
    """Adapts an existing table to :class:`Log` without altering it. Only ``schema`` columns are written.

    The table has no batch ID column, so the last committed batch is recorded in the stream's
    ``checkpoint`` directory and skipped on replay. Only a crash between the insert and writing that
    marker can produce duplicates.
    """

    table: Table
    schema: Schema
    checkpoint: str

    def append(self, rows: DataFrame, batch: MicroBatch) -> None:
        marker = SharedPath(rows.sparkSession, f"{self.checkpoint}/last-appended")
        batch_key = f"{batch.stream_id}-{batch.batch_id}"
        if not (
            batch.first_since_start
            and marker.exists()
            and marker.read_text() == batch_key
        ):
            self.table.insert(conform_to_schema(rows, self.schema))
            marker.write_text(batch_key)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark)


def repartition_if_small(rows: DataFrame, path: str) -> DataFrame:
    """Repartition a table whose scan produces too few splits to use half the cores.

    The shuffle is worthwhile before expensive per-row work, such as parsing or scoring. Larger
    tables already have enough input splits and are returned unchanged.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = SharedPath(spark, path).size()
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(num_tasks)
        if num_tasks >= 2 * (1 + size_bytes // _MIN_SCAN_SPLIT_BYTES)
        else rows
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return ParquetTable(table_path(data_dir, name)).read(spark)
