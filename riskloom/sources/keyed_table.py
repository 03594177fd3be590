"""A merge-on-read Parquet table for streaming upserts, with one current row per key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import (
    conform_to_schema,
    to_ddl,
    create_literal_table,
    project,
)
from riskloom.operators.joins import filter_by_keys
from riskloom.operators.ordering import last_per_key
from riskloom.schema import Schema
from riskloom.sources.files import MARK_SUCCESS, STRICT_READ, SUCCESS_MARKER, SharedPath
from riskloom.sources.tables import MicroBatch


class Store(Protocol):
    """A sink that keeps the latest row per key."""

    def upsert(self, df: DataFrame, batch: MicroBatch | None = None) -> None: ...


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the latest row per key by ``order``, breaking ties by most recent upsert.

    Reads use the latest generation, which consists of a snapshot and one directory per later upsert.
    An upsert writes only its own rows, so a crash cannot corrupt the table. Concurrent writers are
    not supported.

    Once a generation has ``max_folders`` directories, it is compacted into a snapshot that starts
    the next one. A job retains the last two generations it created. :meth:`superseded` lists older
    generations, including those left by earlier jobs.
    """

    path: str
    schema: Schema
    keys: Sequence[str]
    order: Sequence[str] = ()
    max_folders: int = 32
    _started: list[SharedPath] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def upsert(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Upsert rows, skipping a micro-batch that was already committed before a crash.

        If ``order`` is empty, the rows must have unique keys.
        """
        writer_partition = (
            f"writer={batch.stream_id}-{batch.batch_id}" if batch else "writer=job"
        )
        generation, committed_dirs = self._current(df.sparkSession)
        if batch and any(path.endswith(writer_partition) for path in committed_dirs):
            return
        if len(committed_dirs) >= self.max_folders:
            generation = self._start_generation(df.sparkSession)
        updates_df = conform_to_schema(df, self.schema)
        deduplicated_df = (
            last_per_key(updates_df, self.keys, self.order)
            if self.order
            else updates_df
        )
        self._save(deduplicated_df, generation, writer_partition)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current row for each key, or an empty DataFrame if nothing has been written."""
        return self._merged(spark, lambda df: df)

    def read_keys(self, keys_df: DataFrame, row_count: int) -> DataFrame:
        """Return the current rows that match ``keys_df`` on the first key column.

        ``row_count`` is an upper bound on the size of ``keys_df``. The filter is applied before versions
        are merged, so the cost of the merge scales with the requested keys rather than the table.
        """
        key = self.keys[0]
        return self._merged(
            keys_df.sparkSession, lambda df: filter_by_keys(df, keys_df, key, row_count)
        )

    def superseded(self, spark: SparkSession) -> list[str]:
        """List the paths of older generations, which only readers that started earlier still use."""
        paths = [
            str(self._generation(spark, number))
            for number in self._generation_numbers(spark)
        ]
        return paths[: paths.index(str(self._current(spark)[0]))] if paths else []

    def _generation(self, spark: SparkSession, number: int) -> SharedPath:
        return SharedPath(spark, f"{self.path}/generation={number}")

    def _generation_numbers(self, spark: SparkSession) -> list[int]:
        names = SharedPath(spark, self.path).glob("generation=*")
        return sorted(int(name.removeprefix("generation=")) for name in names)

    def _current(self, spark: SparkSession) -> tuple[SharedPath, list[str]]:
        """Return the latest generation with a committed write, and its committed directories."""
        for number in reversed(self._generation_numbers(spark)):
            generation = self._generation(spark, number)
            if markers := generation.glob(f"version=*/writer=*/{SUCCESS_MARKER}"):
                return generation, [
                    f"{generation}/{marker.rpartition('/')[0]}" for marker in markers
                ]
        return self._generation(spark, 0), []

    def _merged(
        self, spark: SparkSession, prefilter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        generation, committed_dirs = self._current(spark)
        if not committed_dirs:
            return create_literal_table(spark, self.schema)
        versioned_schema = {**self.schema, "version": "bigint"}
        reader = spark.read.schema(to_ddl(versioned_schema)).options(
            **STRICT_READ, basePath=str(generation)
        )
        df = prefilter(project(reader.parquet(*committed_dirs), versioned_schema))
        if len(committed_dirs) > 1:
            df = last_per_key(df, self.keys, [*self.order, "version"])
        return project(df, self.schema)

    def _start_generation(self, spark: SparkSession) -> SharedPath:
        generation = self._generation(spark, self._generation_numbers(spark)[-1] + 1)
        self._save(
            self.read(spark).repartitionByRange(*self.keys),
            generation,
            "writer=snapshot",
        )
        self._started.append(generation)
        if len(self._started) > 2:
            self._started.pop(0).delete()
        return generation

    def _save(
        self, df: DataFrame, generation: SharedPath, writer_partition: str
    ) -> None:
        """Write a new version, sorted by key so that selective lookups skip most Parquet pages.

        Incomplete writes also consume a version number, so nothing is ever overwritten.
        """
        output_dir = f"{generation}/version={len(generation.glob('version=*'))}/{writer_partition}"
        df.sortWithinPartitions(*self.keys).write.options(**MARK_SUCCESS).parquet(
            output_dir
        )
