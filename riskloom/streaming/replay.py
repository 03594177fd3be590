"""Replay a stored table as a stream to backfill or test a streaming job."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.sql import extend
from riskloom.operators.ordering import compute_slice_boundaries, slice_number
from riskloom.sources.files import STRICT_STREAM, SharedPath
from riskloom.sources.scratch import create_scratch_folder
from riskloom.sources.tables import ParquetTable

# Approximate input size per core for each backfill micro-batch.
BYTES_PER_CORE = 128 * 1024 * 1024


def stream_table(spark: SparkSession, path: str, bounded: bool = True) -> DataFrame:
    """Stream a Parquet table in place, including files added later.

    If ``bounded``, micro-batches are size-limited and read files in no particular order. Otherwise
    each micro-batch reads all new files, so rows appended in order also arrive in order.
    """
    reader = spark.readStream.schema(ParquetTable(path).read(spark).schema).options(
        **STRICT_STREAM
    )
    if bounded:
        reader = reader.option("maxBytesPerTrigger", _batch_bytes(spark))
    if SharedPath(spark, path).is_file():
        # The file stream source requires a directory or glob, so match a single file with a glob.
        folder, separator, filename = path.rpartition("/")
        path = f"{folder}{separator}{{{filename}}}"
    return reader.parquet(path)


def stream_backlog(df: DataFrame, position_expr: str) -> DataFrame:
    """Stream a copy of ``df`` over at least two micro-batches, in no particular order."""
    spark = df.sparkSession
    slices_dir = _write_slices(df, position_expr, 2)
    reader = spark.readStream.schema(df.schema).options(
        **STRICT_STREAM,
        recursiveFileLookup=True,
        maxBytesPerTrigger=min(_batch_bytes(spark), max(1, slices_dir.size() - 1)),
    )
    return reader.parquet(str(slices_dir))


def replay_in_order(
    spark: SparkSession,
    path: str,
    position_expr: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    min_batches: int = 3,
) -> None:
    """Replay a table in ascending ``position_expr`` ranges, running a query to completion for each.

    The query from ``start_query`` must terminate once it has caught up. It is restarted for every
    range, so its state must survive a restart. Larger tables are split into more ranges.
    """
    df = ParquetTable(path).read(spark)
    num_batches = max(
        min_batches, math.ceil(SharedPath(spark, path).size() / _batch_bytes(spark))
    )
    staging_dir = _write_slices(df, position_expr, num_batches)
    input_dir = SharedPath(spark, create_scratch_folder(spark))
    reader = spark.readStream.schema(df.schema).options(
        **STRICT_STREAM, recursiveFileLookup=True
    )
    for name in sorted(
        staging_dir.glob("slice=*"), key=lambda name: int(name.removeprefix("slice="))
    ):
        (staging_dir / name).rename(input_dir / name)
        start_query(reader.parquet(str(input_dir))).awaitTermination()


def _batch_bytes(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * BYTES_PER_CORE


def _write_slices(df: DataFrame, position_expr: str, num_slices: int) -> SharedPath:
    """Write ``df`` partitioned by ranges of an integer expression, in one pass without a shuffle."""
    path = f"{create_scratch_folder(df.sparkSession)}/slices"
    sliced_df = extend(
        df,
        {
            "slice": slice_number(
                position_expr, compute_slice_boundaries(df, position_expr, num_slices)
            )
        },
    )
    sliced_df.write.partitionBy("slice").parquet(path)
    return SharedPath(df.sparkSession, path)
