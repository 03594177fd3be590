"""Real-time scoring of application messages."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.sql import extend, project
from riskloom.functions.times import PROCESSING_TIME
from riskloom.operators.classifiers import Model
from riskloom.operators.history import BLOCK_COUNT
from riskloom.operators.joins import join_lookup
from riskloom.operators.messages import IS_SCORABLE, decode_applications
from riskloom.operators.stand_ins import with_synthetic_features
from riskloom.runtime import persisted
from riskloom.schema import ARRIVAL_ORDER, EVENT_FIELDS, ID, SCORE
from riskloom.sources.tables import MicroBatch, ParquetLog, Table
from riskloom.streaming.delivery import ScoreSinks
from riskloom.streaming.runner import StreamRunner

ARRIVAL_TIME_COLUMN = "arrived_at"


def create_rejected_message_log(path: str) -> ParquetLog:
    """Return a log for messages that could not be scored, including their payloads."""
    return ParquetLog(path, {**ARRIVAL_ORDER, "msg_value": "binary"})


def start_scoring(
    messages_df: DataFrame,
    model: Model,
    sinks: ScoreSinks,
    runner: StreamRunner,
    clock: str = PROCESSING_TIME,
    history: Table | None = None,
    stand_ins: bool = False,
) -> StreamingQuery:
    """Score each message once and write to the sinks. Messages without an integer id are rejected.

    ``clock`` is the SQL expression for the scoring timestamp. Features absent from a message are
    looked up in ``history``, a per-applicant feature table that is reread for each micro-batch. Any
    remaining features get synthetic values if ``stand_ins`` is set and are otherwise left missing.
    """
    decoded_df = decode_applications(messages_df, [*ARRIVAL_ORDER, "msg_value"])
    unscorable_payload = {"msg_value": f"IF({IS_SCORABLE}, NULL, msg_value)"}
    events_df = project(
        decoded_df, [*ARRIVAL_ORDER, *EVENT_FIELDS], {"ts": clock, **unscorable_payload}
    )

    def score_events(df: DataFrame, **extra_columns: str) -> DataFrame:
        features_df = with_synthetic_features(df, model.features) if stand_ins else df
        return project(
            model.score(features_df),
            [*ARRIVAL_ORDER, ID, SCORE, "ts", "msg_value"],
            extra_columns,
        )

    if history is None:
        return runner.start(score_events(events_df), sinks.deliver)

    def enrich_and_deliver(batch_df: DataFrame, batch: MicroBatch) -> None:
        enriched_df = join_lookup(
            batch_df, history.read(batch_df.sparkSession), ID, batch.row_count
        )
        with persisted(
            score_events(enriched_df, **{BLOCK_COUNT: f"coalesce({BLOCK_COUNT}, 0)"})
        ) as scores_df:
            sinks.deliver(scores_df, batch)

    return runner.start(events_df, enrich_and_deliver)


def score_with_event_time(messages_df: DataFrame, model: Model) -> DataFrame:
    """Return the scorable messages with their decoded fields, score and ``happened_at``.

    ``happened_at`` is the message's event time if it can be parsed, and its arrival time otherwise.
    """
    events_df = decode_applications(messages_df, ARRIVAL_ORDER, event_time=True).filter(
        IS_SCORABLE
    )
    return model.score(
        extend(events_df, {"happened_at": "coalesce(event_time, arrived_at)"})
    )
