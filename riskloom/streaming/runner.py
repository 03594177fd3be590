"""Run streaming queries: checkpointing, triggers and micro-batch delivery to sinks."""

import logging
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.runtime import persisted
from riskloom.sources.tables import MicroBatch

logger = logging.getLogger(__name__)

TRIGGER_INTERVAL = "15 seconds"

BatchHandler = Callable[[DataFrame, MicroBatch], None]


def log_batch(batch: MicroBatch) -> None:
    """Log the id and row count of a completed micro-batch. This is the default reporter."""
    logger.info("batch %d: %d rows written", batch.batch_id, batch.row_count)


@contextmanager
def counted(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Cache a micro-batch for the duration of the context and yield it with its row count."""
    with persisted(rows):
        yield rows, rows.count()


@dataclass(frozen=True)
class StreamRunner:
    """Starts a streaming query that resumes from ``checkpoint``.

    The query triggers every ``interval``; if None, it processes the available data and stops. A
    source that knows its batch sizes can supply a custom ``open_batch`` to skip the count.
    """

    checkpoint: str
    interval: str | None = TRIGGER_INTERVAL
    report: Callable[[MicroBatch], None] = log_batch
    open_batch: Callable[[DataFrame], AbstractContextManager[tuple[DataFrame, int]]] = (
        counted
    )

    def start(
        self, stream_df: DataFrame, batch_handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Start the query. Each micro-batch is computed once, then handled and reported unless empty."""
        batch_counter = count()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with self.open_batch(batch_df) as (df, row_count):
                batch = MicroBatch(
                    stream_id, batch_id, row_count, next(batch_counter) == 0
                )
                if batch.row_count:
                    batch_handler(df.coalesce(batch.tasks), batch)
                    self.report(batch)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", self.checkpoint).start()
