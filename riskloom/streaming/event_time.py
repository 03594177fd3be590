"""Track each applicant's latest score by event time, so late messages cannot overwrite it."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.sql import aggregate, to_ddl, project, struct
from riskloom.operators.classifiers import Model
from riskloom.operators.joins import join_lookup
from riskloom.runtime import persisted
from riskloom.schema import ARRIVAL_ORDER, ID, POSITION, SCORE
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import MicroBatch
from riskloom.streaming.runner import StreamRunner
from riskloom.streaming.scoring import score_with_event_time

_ARRIVAL = f"struct<{to_ddl(ARRIVAL_ORDER)}>"
_MESSAGE = {"happened_at": "timestamp_ntz", "arrival": _ARRIVAL, SCORE: "double"}
_STATE = {
    ID: "bigint",
    "newest": f"struct<{to_ddl(_MESSAGE)}>",
    "last_arrival": _ARRIVAL,
    "late_arrivals": "bigint",
}


@dataclass(frozen=True)
class LatestScoresByEventTime:
    """Tracks each applicant's latest message by event time and the number that arrived after it.

    When micro-batches follow arrival order, one state row per applicant is enough to maintain the
    count. However, topic partitions can be consumed out of order, so the latest message may have
    arrived before messages already processed. The arrivals table is read only in that case.
    """

    path: str

    def start(
        self, messages_df: DataFrame, model: Model, runner: StreamRunner
    ) -> StreamingQuery:
        """Start the query that updates the latest scores. The later arrival wins event-time ties."""
        arrival_expr = {"arrival": struct(list(ARRIVAL_ORDER))}
        scores_df = project(
            score_with_event_time(messages_df, model),
            [ID, "happened_at", SCORE],
            arrival_expr,
        )
        return runner.start(scores_df, self._apply)

    def read(self, spark: SparkSession) -> DataFrame:
        columns = {
            **{name: f"newest.arrival.{name}" for name in POSITION},
            "event_time": "newest.happened_at",
            SCORE: f"newest.{SCORE}",
            "late_arrivals": "late_arrivals",
        }
        return project(self._state.read(spark), [ID], columns)

    @cached_property
    def _state(self) -> KeyedTable:
        return KeyedTable(f"{self.path}/state", _STATE, [ID])

    @cached_property
    def _arrivals(self) -> KeyedTable:
        return KeyedTable(
            f"{self.path}/arrivals",
            {ID: "bigint", "arrival": _ARRIVAL},
            [ID, "arrival"],
        )

    def _apply(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Apply a micro-batch. State is written first, so the arrivals table is never ahead of it."""
        with persisted(
            self._contest(batch_df, batch).repartition(batch.tasks, ID)
        ) as latest_df:
            arrivals_df, row_count = batch_df.select(ID, "arrival"), batch.row_count
            out_of_order_df = latest_df.filter("overtaken")
            if key_count := out_of_order_df.count():
                arrivals_df, row_count = (
                    arrivals_df.union(
                        self._arrivals.read_keys(out_of_order_df, key_count)
                    ),
                    None,
                )
            latest_arrival_df = project(latest_df, [ID], {"won_at": "newest.arrival"})
            late_df = join_lookup(arrivals_df, latest_arrival_df, ID, row_count).filter(
                "arrival > won_at"
            )
            counts_df = latest_df.join(
                aggregate(late_df, [ID], {"late": "count(*)"}), ID, "left"
            )
            total_expr = {"late_arrivals": "carried + coalesce(late, 0)"}
            self._state.upsert(
                project(counts_df, [ID, "newest", "last_arrival"], total_expr), batch
            )
        self._arrivals.upsert(batch_df, batch)

    def _contest(self, batch_df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Merge the batch with stored state to get the latest message for each applicant in it."""
        batch_aggs = {
            "own": f"max({struct(list(_MESSAGE))})",
            "own_last": "max(arrival)",
        }
        state_df = self._state.read_keys(batch_df, batch.row_count)
        merge_exprs = {
            "newest": "greatest(own, newest)",
            "last_arrival": "greatest(own_last, last_arrival)",
            "carried": "IF(newest >= own, late_arrivals, 0)",
            "overtaken": "own > newest AND own.arrival < last_arrival",
        }
        return project(
            aggregate(batch_df, [ID], batch_aggs).join(state_df, ID, "left"),
            [ID],
            merge_exprs,
        )
