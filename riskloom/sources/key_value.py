"""Bulk puts and gets for key-value stores that have no Spark connector.

This module runs on the executors. It is pickled by value and imports nothing from this package,
so the package does not need to be installed there.
"""

import sys
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from functools import partial
from itertools import chain
from typing import NamedTuple, Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_REQUEST = 1000


class Put(NamedTuple):
    """Cells to write for a row key. ``sequence`` is the row's position in the source, if any."""

    row_key: bytes
    cells: Mapping[bytes, bytes]
    sequence: int | None


class Connection(Protocol):
    """Key-value store client. Only lookups need ``fetch``, which returns cells for existing keys."""

    def send(self, puts: Sequence[Put]) -> None: ...

    def fetch(
        self, row_keys: Sequence[bytes], cell_names: Sequence[bytes]
    ) -> Mapping[bytes, Mapping[bytes, bytes]]: ...

    def close(self) -> None: ...


def deliver_puts(
    df: DataFrame,
    cell_mapping: Mapping[str, str],
    connect: Callable[[], Connection],
    sequence: str = "NULL",
    batch_size: int = ROWS_PER_REQUEST,
) -> int:
    """Send one UTF-8 encoded put per row and return the number of puts sent.

    ``cell_mapping`` maps string columns to cell names, and the ``row_key`` column holds the key.
    A retried task resends its puts, which is idempotent for a keyed store.
    """
    cell_names = [name.encode() for name in cell_mapping.values()]

    def send_batch(connection: Connection, batch: pa.RecordBatch) -> pa.RecordBatch:
        records = zip(*(column.to_pylist() for column in batch.columns))
        connection.send(
            [
                Put(key, dict(zip(cell_names, values)), seq)
                for key, seq, *values in records
            ]
        )
        return pa.record_batch({"sent": [batch.num_rows]})

    binary_df = df.selectExpr(
        "CAST(row_key AS binary)",
        f"CAST({sequence} AS bigint) AS _sequence",
        *(f"CAST({column} AS binary)" for column in cell_mapping),
    )
    counts_df = binary_df.mapInArrow(
        partial(_process_in_batches, connect, batch_size, send_batch), "sent bigint"
    )
    return counts_df.groupBy().sum().collect()[0][0] or 0


def fetch_cells(
    keys_df: DataFrame,
    cell_mapping: Mapping[str, str],
    connect: Callable[[], Connection],
    batch_size: int = ROWS_PER_REQUEST,
) -> DataFrame:
    """Look up each ``row_key`` and return one string column per cell, with null for missing cells."""
    cell_names = [name.encode() for name in cell_mapping.values()]
    schema = pa.schema(dict.fromkeys(["row_key", *cell_mapping], pa.binary()))

    def fetch_batch(connection: Connection, batch: pa.RecordBatch) -> pa.RecordBatch:
        row_keys = batch.column(0).to_pylist()
        cells_by_key = connection.fetch(row_keys, cell_names)
        columns = (
            [cells_by_key.get(key, {}).get(name) for key in row_keys]
            for name in cell_names
        )
        return pa.record_batch([row_keys, *columns], schema=schema)

    binary_df = keys_df.selectExpr("CAST(row_key AS binary)")
    df = binary_df.mapInArrow(
        partial(_process_in_batches, connect, batch_size, fetch_batch),
        from_arrow_schema(schema),
    )
    return df.selectExpr(
        *(f"make_valid_utf8(CAST({name} AS string)) AS {name}" for name in schema.names)
    )


def _process_in_batches(
    connect: Callable[[], Connection],
    batch_size: int,
    request: Callable[[Connection, pa.RecordBatch], pa.RecordBatch],
    partition: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Process a partition in requests of at most ``batch_size`` rows.

    All requests share one connection, which is closed even on failure.
    """
    first_batch = next(partition, None)
    if first_batch is not None:
        with closing(connect()) as connection:
            for batch in chain([first_batch], partition):
                for start in range(0, batch.num_rows, batch_size):
                    yield request(connection, batch.slice(start, batch_size))


class HBaseConnection:
    """Connection to an HBase table through a Thrift gateway. Requires ``happybase`` on the executors."""

    def __init__(self, host: str, port: int, table: str):
        try:
            import happybase
        except ImportError as error:
            raise ImportError(
                "writing to HBase needs happybase on every executor"
            ) from error
        self._connection = happybase.Connection(host=host, port=port)
        self._table = table

    def send(self, puts: Sequence[Put]) -> None:
        with self._connection.table(self._table).batch(transaction=True) as mutations:
            for put in puts:
                mutations.put(put.row_key, put.cells)

    def fetch(
        self, row_keys: Sequence[bytes], cell_names: Sequence[bytes]
    ) -> Mapping[bytes, Mapping[bytes, bytes]]:
        return dict(
            self._connection.table(self._table).rows(row_keys, columns=cell_names)
        )

    def close(self) -> None:
        self._connection.close()


class JournalConnection:
    """Connection that logs puts to Parquet files in a shared directory, for dry runs and audits."""

    SCHEMA = pa.schema(
        {
            "row_key": pa.binary(),
            "cells": pa.map_(pa.binary(), pa.binary()),
            "sequence": pa.int64(),
        }
    )

    def __init__(self, journal_dir: str):
        self._files, journal_dir = FileSystem.from_uri(
            journal_dir.replace("s3a://", "s3://", 1)
        )
        self._files.create_dir(journal_dir)
        filename = f"{uuid.uuid4().hex}.parquet"
        self._unfinished = f"{journal_dir}/_{filename}"
        self._finished = f"{journal_dir}/{filename}"
        self._writer = pq.ParquetWriter(
            self._unfinished, self.SCHEMA, filesystem=self._files
        )

    def send(self, puts: Sequence[Put]) -> None:
        self._writer.write_table(
            pa.table(list(map(list, zip(*puts))), schema=self.SCHEMA)
        )

    def close(self) -> None:
        self._writer.close()
        self._files.move(self._unfinished, self._finished)


def read_journal(spark: SparkSession, journal_dir: str) -> DataFrame:
    """Read the puts in a journal, dropping duplicates caused by task retries."""
    puts_df = spark.read.schema(from_arrow_schema(JournalConnection.SCHEMA)).parquet(
        journal_dir
    )
    entries_df = puts_df.withColumn("cells", F.map_entries("cells"))
    return entries_df.distinct().withColumn("cells", F.map_from_entries("cells"))
