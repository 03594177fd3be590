"""Fault injection for verifying that a stream's sinks are complete and consistent after recovery."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources.keyed_table import Store
from riskloom.sources.tables import MicroBatch
from riskloom.streaming.runner import BatchHandler, StreamRunner

logger = logging.getLogger(__name__)


class PlannedOutage(RuntimeError):
    """Raised deliberately to test failure recovery."""


@dataclass
class FailOnceStore:
    """A store wrapper that fails one batch once, simulating an outage of a single sink."""

    store: Store
    batch_id: int
    failed: bool = False

    def upsert(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        if batch and batch.batch_id >= self.batch_id and not self.failed:
            self.failed = True
            raise PlannedOutage(f"the store is down for batch {batch.batch_id}")
        self.store.upsert(df, batch)


@dataclass(frozen=True)
class HaltingRunner(StreamRunner):
    """A runner that fails its query before batch ``halt_before``, once all earlier batches are committed.

    A restart resumes from that batch and continues normally.
    """

    halt_before: int = 1

    def start(
        self, stream_df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        def process_or_fail(batch_df: DataFrame, batch: MicroBatch) -> None:
            if batch.batch_id == self.halt_before and not batch.first_since_start:
                raise PlannedOutage(f"halted ahead of batch {batch.batch_id}")
            handler(batch_df, batch)

        return super().start(stream_df, process_or_fail, mode)


def restart_after_failure(start_query: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Run a self-terminating query and restart it once if it fails with :class:`PlannedOutage`."""
    query = start_query()
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if PlannedOutage.__name__ not in str(error):
            raise
        logger.info("restarting after the planned outage")
        return start_query()
    logger.warning(
        "the stream ended before the planned outage, so no recovery was tried"
    )
    return query
