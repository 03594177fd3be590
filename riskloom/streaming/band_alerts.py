"""Alerts for applicants whose new score moves them into another risk band."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.bands import get_band_field
from riskloom.functions.sql import project
from riskloom.operators.joins import MIN_HOT_KEY_ROWS
from riskloom.operators.ordering import compute_slice_boundaries, with_previous_value
from riskloom.operators.scores import IS_USABLE
from riskloom.schema import ID, LOG_ORDER, SCORE, SCORE_FIELDS, Schema
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import Log, MicroBatch
from riskloom.streaming.runner import StreamRunner

ALERT: Schema = {
    **LOG_ORDER,
    ID: "bigint",
    "ts": "timestamp_ntz",
    f"old_{SCORE}": "double",
    f"new_{SCORE}": "double",
    "old_band": "string",
    "new_band": "string",
}

_COLUMNS = [*LOG_ORDER, *SCORE_FIELDS]
_MAX_SLICES = 256


def start_band_alerts(
    scores_df: DataFrame, state_table: KeyedTable, alert_log: Log, runner: StreamRunner
) -> StreamingQuery:
    """Start a query that alerts on risk band changes. Batches must arrive in ``log_seq`` order.

    ``state_table`` persists each applicant's latest score across batches and restarts. It is updated
    after the alerts are written, so a replayed batch either finds its alerts already committed or
    still sees the previous scores.
    """

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        state_df = state_table.read_keys(batch_df, batch.row_count)
        num_slices = min(_MAX_SLICES, math.ceil(batch.row_count / MIN_HOT_KEY_ROWS))
        alert_log.append(detect_band_changes(batch_df, state_df, num_slices), batch)
        state_table.upsert(batch_df, batch)

    return runner.start(scores_df.filter(IS_USABLE).select(*_COLUMNS), process_batch)


def detect_band_changes(
    scores_df: DataFrame, state_df: DataFrame, num_slices: int
) -> DataFrame:
    """Return the scores whose risk band differs from that of the applicant's previous score.

    The previous score may come from ``state_df``. An applicant's scores are spread over up to
    ``num_slices`` tasks.
    """
    combined_df = project(scores_df, _COLUMNS, {"is_new": "true"}).union(
        project(state_df, _COLUMNS, {"is_new": "false"})
    )
    lagged_df = with_previous_value(
        combined_df,
        ID,
        "log_seq",
        SCORE,
        compute_slice_boundaries(scores_df, "log_seq", num_slices),
    )
    alert_columns = {
        f"old_{SCORE}": f"previous_{SCORE}",
        f"new_{SCORE}": SCORE,
        "old_band": get_band_field(f"previous_{SCORE}"),
        "new_band": get_band_field(SCORE),
    }
    return project(
        lagged_df.filter("is_new"), ["log_seq", ID, "ts"], alert_columns
    ).filter("old_band != new_band")
