"""Streaming intake: validate, enrich and publish requests as they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.times import PROCESSING_TIME
from riskloom.operators.requests import (
    select_accepted,
    check_requests,
    build_enriched_events,
    select_rejected,
)
from riskloom.sources.tables import Log, MicroBatch
from riskloom.sources.topics import Topic
from riskloom.streaming.runner import StreamRunner


def start_intake(
    requests_df: DataFrame,
    lookup_dfs: Sequence[DataFrame],
    topic: Topic,
    rejected_log: Log,
    runner: StreamRunner,
    clock: str = PROCESSING_TIME,
) -> StreamingQuery:
    """Publish one event per accepted request, enriched from the first of ``lookup_dfs`` with its id."""

    def process_batch(checked_df: DataFrame, batch: MicroBatch) -> None:
        if not select_rejected(checked_df).isEmpty():
            rejected_log.append(select_rejected(checked_df), batch)
        topic.publish(
            build_enriched_events(
                select_accepted(checked_df), lookup_dfs, clock, batch.row_count
            )
        )

    return runner.start(check_requests(requests_df), process_batch)
