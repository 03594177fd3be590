"""Batch jobs that support real-time scoring: history feature refresh, score lookups and model rollout."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import extend
from riskloom.functions.times import PROCESSING_TIME
from riskloom.operators.classifiers import Model
from riskloom.operators.history import HistoryTables, history_features
from riskloom.operators.messages import IS_SCORABLE, decode_applications
from riskloom.operators.ordering import last_per_key
from riskloom.operators.scores import build_score_report
from riskloom.schema import ARRIVAL_ORDER, ID
from riskloom.sources.keyed_table import Store
from riskloom.sources.score_stores import ScoreSource, to_id_dataframe
from riskloom.sources.scratch import working_tables
from riskloom.sources.tables import Table


def store_history(history: HistoryTables, table: Table) -> None:
    """Overwrite the history feature table, sorted by ID to reduce the data scanned per micro-batch."""
    features_df = history_features(history)
    with working_tables(features_df.sparkSession) as checkpoint:
        table.overwrite(
            checkpoint(features_df).repartitionByRange(ID).sortWithinPartitions(ID)
        )


def look_up_scores(
    spark: SparkSession, store: ScoreSource, applicants: int | DataFrame
) -> DataFrame:
    """Return the stored score for a single ID, or for each distinct ID in a DataFrame.

    Applicants without a readable score are returned with ``found`` set to false. An unreadable
    store raises an error.
    """
    ids_df = to_id_dataframe(spark, applicants).select(ID).distinct()
    return build_score_report(ids_df.join(store.scores(spark, applicants), ID, "left"))


def get_latest_applications(messages_df: DataFrame) -> DataFrame:
    """Return each applicant's latest scorable message, decoded. Only these determine the stored scores."""
    events_df = decode_applications(messages_df, ARRIVAL_ORDER).filter(IS_SCORABLE)
    return last_per_key(events_df, [ID], list(ARRIVAL_ORDER))


def rescore(
    applications: DataFrame,
    model: Model,
    store: Store,
    timestamp_expr: str = PROCESSING_TIME,
) -> None:
    """Score the output of :func:`get_latest_applications` and upsert the results into the store."""
    store.upsert(model.score(extend(applications, {"ts": timestamp_expr})))
