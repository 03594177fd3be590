"""Deduplicate messages resent by clients, so each application is scored once."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.sql import aggregate, extend, struct
from riskloom.operators.classifiers import Model
from riskloom.operators.messages import IS_SCORABLE, decode_applications
from riskloom.runtime import session_settings
from riskloom.schema import ARRIVAL_ORDER, EVENT_FIELDS, ID, SCORE
from riskloom.sources.keyed_table import KeyedTable, Store
from riskloom.streaming.runner import StreamRunner

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def application_table(path: str) -> KeyedTable:
    """Return the table of each application's first arrival and score, keyed by payload SHA-256."""
    return KeyedTable(
        path,
        {"digest": "binary", **ARRIVAL_ORDER, ID: "bigint", SCORE: "double"},
        ["digest"],
    )


def start_dropping_resends(
    messages: DataFrame, model: Model, applications: Store, runner: StreamRunner
) -> StreamingQuery:
    """Deduplicate messages with identical payloads, keeping and scoring the first to arrive.

    ``dropDuplicates`` would keep an arbitrary duplicate and shuffle all of them. An aggregation picks
    the first and combines duplicates before the shuffle. It re-emits its result whenever another
    duplicate arrives, so only results from the current micro-batch are scored. Duplicates can be
    arbitrarily late, so state keeps one row per application indefinitely, in RocksDB rather than
    on the heap.
    """
    dedup_exprs = {
        "digest": "unhex(sha2(msg_value, 256))",
        "seen_at": "current_timestamp()",
    }
    events_df = decode_applications(
        extend(messages, dedup_exprs), [*dedup_exprs, *ARRIVAL_ORDER]
    ).filter(IS_SCORABLE)
    first_arrival_agg = {
        "copy": f"min({struct([*ARRIVAL_ORDER, 'seen_at', *EVENT_FIELDS])})"
    }
    deduplicated_df = aggregate(events_df, ["digest"], first_arrival_agg).select(
        "digest", "copy.*"
    )
    scores_df = model.score(deduplicated_df.filter("seen_at = current_timestamp()"))
    with session_settings(messages.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return runner.start(scores_df, applications.upsert, mode="update")
