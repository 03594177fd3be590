"""Fan out a stream of scores to a log, a topic and a latest-score store."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.messages import encode_scores
from riskloom.operators.scores import IS_USABLE
from riskloom.runtime import run_concurrently
from riskloom.schema import SCORE_FIELDS
from riskloom.sources.keyed_table import Store
from riskloom.sources.tables import Log, MicroBatch
from riskloom.sources.topics import Topic
from riskloom.streaming.runner import StreamRunner

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoreSinks:
    """Output sinks for scores. Each sink is optional.

    All sinks are written from the same cached batch, so they receive identical scores. If one fails,
    the whole batch is replayed after a restart. Logs and stores handle the replay idempotently, while
    the topic receives duplicates (at-least-once delivery).
    """

    log: Log | None = None
    topic: Topic | None = None
    store: Store | None = None
    rejects: Log | None = None

    def deliver(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Write rows with an ID and a finite score to the sinks, and route invalid rows to ``rejects``."""
        valid_df = batch_df.filter(IS_USABLE).drop("msg_value")
        valid_count = valid_df.count()
        writes: list[Callable[[], None]] = []
        if self.log and valid_count:
            writes.append(lambda: self.log.append(valid_df, batch))
        if self.topic and valid_count:
            writes.append(lambda: publish_scores(valid_df, self.topic))
        if self.store and valid_count:
            writes.append(lambda: self.store.upsert(valid_df, batch))
        if self.rejects and valid_count < batch.row_count:
            writes.append(
                lambda: self.rejects.append(batch_df.filter(f"NOT {IS_USABLE}"), batch)
            )
        run_concurrently(batch_df.sparkSession, *writes)
        logger.info(
            "batch %d: %d scores of %d rows",
            batch.batch_id,
            valid_count,
            batch.row_count,
        )


def publish_scores(scores_df: DataFrame, topic: Topic) -> None:
    """Publish scores as JSON messages keyed by applicant. Extra columns can be sent as headers."""
    extra_columns = [name for name in scores_df.columns if name not in SCORE_FIELDS]
    topic.publish(encode_scores(scores_df, extra_columns))


def start_delivery(
    scores_df: DataFrame, sinks: ScoreSinks, runner: StreamRunner
) -> StreamingQuery:
    """Start a query that writes an already scored stream to ``sinks``."""
    return runner.start(scores_df, sinks.deliver)


def start_publishing(
    scores_df: DataFrame, topic: Topic, runner: StreamRunner
) -> StreamingQuery:
    """Start a query that publishes every row of a score stream, including rows missing an ID or score."""
    return runner.start(
        scores_df, lambda batch_df, batch: publish_scores(batch_df, topic)
    )
