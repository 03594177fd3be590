"""Incrementally update repayment features from a stream of payments."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.sql import aggregate, extend, project
from riskloom.operators.history import PREVIOUS_LOAN_ID, PAYMENT_MEASURES
from riskloom.runtime import persisted
from riskloom.schema import ID
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import MicroBatch
from riskloom.streaming.runner import StreamRunner

_LOAN_COUNT = f"install_{PREVIOUS_LOAN_ID}_nunique"
_FEATURES = [
    _LOAN_COUNT,
    *(
        f"install_{name}_{stat}"
        for name, (_, stats) in PAYMENT_MEASURES.items()
        for stat in stats
    ),
]

# Mergeable partial aggregates, as (column, statistic, expression). A mean only needs an extra
# count, since every measure already has a sum.
_TOTALS = [
    (f"install_{name}_{stat}", stat, expr)
    for name, (expr, stats) in PAYMENT_MEASURES.items()
    for stat in ("count" if stat == "mean" else stat for stat in stats)
]
_PAYMENT_AGGREGATES = {
    column: f"CAST({stat}({expr}) AS double)" for column, stat, expr in _TOTALS
}
_MERGE_AGGREGATES = {
    _LOAN_COUNT: f"sum({_LOAN_COUNT})",
    **{
        column: f"{'sum' if stat == 'count' else stat}({column})"
        for column, stat, _ in _TOTALS
    },
}
_MEANS = {
    f"install_{name}_mean": f"try_divide(install_{name}_sum, install_{name}_count)"
    for name in PAYMENT_MEASURES
}


@dataclass(frozen=True)
class InstallmentFeatures:
    """Maintains a feature table that matches the batch computation over all payments so far.

    Each micro-batch is aggregated per loan and merged with the stored rows for its applicants.
    Past payments are never reread. A second table tracks the loans already seen, which keeps the
    distinct loan count exact without storing an unbounded set in any row.
    """

    path: str

    def start(self, payments_df: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start the query that upserts features for the applicants in each micro-batch."""
        return runner.start(payments_df.filter(f"{ID} IS NOT NULL"), self.apply)

    def read(self, spark: SparkSession) -> DataFrame:
        return project(self._features.read(spark), [ID, *_FEATURES])

    def apply(self, payments_df: DataFrame, batch: MicroBatch) -> None:
        """Merge one micro-batch. Its loans are written last, so they still count as new on replay."""
        stored_df = self._features.read_keys(payments_df, batch.row_count)
        seen_loans_df = self._loans.read_keys(payments_df, batch.row_count)
        per_loan_df = aggregate(
            payments_df, [ID, PREVIOUS_LOAN_ID], _PAYMENT_AGGREGATES
        )
        flagged_df = per_loan_df.join(
            extend(seen_loans_df, {"seen": "true"}), [ID, PREVIOUS_LOAN_ID], "left"
        )
        is_new_expr = {
            _LOAN_COUNT: f"CAST(seen IS NULL AND {PREVIOUS_LOAN_ID} IS NOT NULL AS double)"
        }
        with persisted(
            extend(flagged_df, is_new_expr).repartition(
                batch.tasks, ID, PREVIOUS_LOAN_ID
            )
        ) as loans_df:
            totals_df = project(loans_df, [ID, *_MERGE_AGGREGATES]).union(
                project(stored_df, [ID, *_MERGE_AGGREGATES])
            )
            self._features.upsert(
                extend(aggregate(totals_df, [ID], _MERGE_AGGREGATES), _MEANS), batch
            )
            self._loans.upsert(loans_df.filter(f"{_LOAN_COUNT} = 1"), batch)

    @cached_property
    def _features(self) -> KeyedTable:
        schema = {
            ID: "bigint",
            **dict.fromkeys([*_FEATURES, *_MERGE_AGGREGATES], "double"),
        }
        return KeyedTable(f"{self.path}/features", schema, [ID])

    @cached_property
    def _loans(self) -> KeyedTable:
        return KeyedTable(
            f"{self.path}/loans",
            {ID: "bigint", PREVIOUS_LOAN_ID: "bigint"},
            [ID, PREVIOUS_LOAN_ID],
        )
