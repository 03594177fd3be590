"""Application topic consumers that do not score: message archiving and rate-limited backlog replay."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.sql import extend, project
from riskloom.operators.messages import decode_utf8, decode_applications
from riskloom.operators.ordering import with_running_totals
from riskloom.runtime import session_settings
from riskloom.schema import ARRIVAL_ORDER, ID, POSITION, Schema
from riskloom.sources.files import STRICT_READ, SharedPath
from riskloom.sources.scratch import working_folder, working_tables
from riskloom.sources.tables import Log, MicroBatch
from riskloom.streaming.runner import BatchHandler, StreamRunner

ARCHIVED_MESSAGE: Schema = {
    **ARRIVAL_ORDER,
    "key_text": "string",
    "value_text": "string",
}
RECEIPT: Schema = {
    **dict.fromkeys(POSITION, "bigint"),
    ID: "bigint",
    "ts": "timestamp",
    "batch_rows": "bigint",
}

_POLL_SECONDS = 0.1

# A batch reads only the partition directories holding its messages, and skips unrelated Parquet pages.
_MESSAGES_PER_FOLDER = 50_000
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "false",
}

# Each batch's plan has different literals. Up to this size, codegen takes longer than execution.
_MAX_INTERPRETED_ROWS = 5000
_NO_CODEGEN_SETTINGS = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}

# On a mounted file system a plain rename is atomic, and avoids the shell commands Hadoop otherwise runs.
_CHECKPOINT_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
_FS_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def start_archiving(
    messages_df: DataFrame, archive: Log, runner: StreamRunner
) -> StreamingQuery:
    """Start a query that archives every message as UTF-8 text, including malformed ones."""
    text_columns = {
        "key_text": decode_utf8("msg_key"),
        "value_text": decode_utf8("msg_value"),
    }
    return runner.start(
        project(messages_df, ARRIVAL_ORDER, text_columns), archive.append
    )


def write_receipts(receipt_log: Log, messages_df: DataFrame, batch: MicroBatch) -> None:
    """Record the processing timestamp and micro-batch size for each message."""
    audit_columns = {"ts": "current_timestamp()", "batch_rows": f"{batch.row_count}L"}
    receipt_log.append(
        extend(decode_applications(messages_df, fields={ID: "bigint"}), audit_columns),
        batch,
    )


def work_off(
    backlog: DataFrame, deliver: BatchHandler, runner: StreamRunner, batch_cap: int
) -> None:
    """Drain a backlog in offset order, with at most ``batch_cap`` messages per micro-batch.

    Spark's file source orders by modification time and ignores message offsets. Instead, messages are
    indexed in offset order, and a rate source generates and checkpoints those indices. A restart
    resumes from the checkpoint, provided it is given the same backlog.
    """
    spark = backlog.sparkSession
    with working_folder(spark) as scratch_dir:
        queue = _BacklogQueue(backlog, f"{scratch_dir}/queue", batch_cap)
        rate_df = (
            spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", batch_cap)
            .load()
        )
        queue_runner = replace(
            runner, interval=runner.interval or "0 seconds", open_batch=queue.take
        )
        with session_settings(
            spark, _low_overhead_settings(spark, runner.checkpoint, batch_cap)
        ):
            query = queue_runner.start(rate_df, deliver)
        while not query.awaitTermination(_POLL_SECONDS):
            if queue.drained and _get_end_offset(query) >= queue.size:
                query.stop()


class _BacklogQueue:
    """Stores messages indexed in offset order, so the cost of a batch is independent of backlog size."""

    def __init__(self, backlog: DataFrame, path: str, batch_cap: int):
        with working_tables(backlog.sparkSession) as materialize:
            order_by = ["msg_offset", "msg_partition"]
            numbered_df = with_running_totals(
                extend(backlog, {"_n": "1L"}), ["_n"], order_by, store=materialize
            )
            indexed_df = project(
                numbered_df, backlog.columns, {"_place": "_n_so_far - 1"}
            )
            output_df = extend(
                indexed_df, {"_folder": f"_place DIV {_MESSAGES_PER_FOLDER}"}
            )
            writer = output_df.sortWithinPartitions("_folder", "_place").write.options(
                **_SMALL_PAGE_OPTIONS
            )
            writer.partitionBy("_folder").parquet(path)
        self._path = path
        self._schema = indexed_df.schema
        self._batch_cap = batch_cap
        self.size = self._read(backlog.sparkSession, path).count()
        self._end: int | None = None
        self._folders = range(0)
        self._rows = indexed_df.limit(0)

    @property
    def drained(self) -> bool:
        return (self._end or 0) >= self.size

    @contextmanager
    def take(self, indices_df: DataFrame) -> Iterator[tuple[DataFrame, int]]:
        """Yield the messages in a batch's index range, along with their count.

        ``indices_df`` is only evaluated for the first batch after a start. Each later batch continues
        from the end of the previous one.
        """
        if self._end is None:
            first_index, self._end = indices_df.selectExpr(
                "min(value)", "max(value) + 1"
            ).first()
        else:
            first_index, self._end = self._end, self._end + self._batch_cap
        row_count = max(0, min(self._end, self.size) - first_index)
        last_index = first_index + row_count - 1
        partitions = range(
            first_index // _MESSAGES_PER_FOLDER, last_index // _MESSAGES_PER_FOLDER + 1
        )
        if row_count and partitions != self._folders:
            paths = (f"{self._path}/_folder={partition}" for partition in partitions)
            self._folders, self._rows = partitions, self._read(
                indices_df.sparkSession, *paths
            )
        yield self._rows.filter(f"_place BETWEEN {first_index} AND {last_index}").drop(
            "_place"
        ), row_count

    def _read(self, spark: SparkSession, *paths: str) -> DataFrame:
        return spark.read.schema(self._schema).options(**STRICT_READ).parquet(*paths)


def _low_overhead_settings(
    spark: SparkSession, checkpoint_dir: str, batch_cap: int
) -> dict[str, str]:
    """Return Spark settings that reduce the fixed overhead of each micro-batch."""
    settings = dict(_NO_CODEGEN_SETTINGS) if batch_cap <= _MAX_INTERPRETED_ROWS else {}
    if SharedPath(spark, checkpoint_dir).uri().startswith("file:"):
        settings[_CHECKPOINT_MANAGER_KEY] = (
            spark.conf.get(_CHECKPOINT_MANAGER_KEY, None) or _FS_CHECKPOINT_MANAGER
        )
    return settings


def _get_end_offset(query: StreamingQuery) -> int:
    progress = query.lastProgress
    return (
        json.loads(progress.json)["sources"][0]["endOffset"]["offset"]
        if progress
        else 0
    )
