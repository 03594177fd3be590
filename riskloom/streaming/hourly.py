"""Monitor the scoring stream by event hour and risk band."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.bands import get_band_field
from riskloom.functions.numbers import finite_or_default
from riskloom.operators.classifiers import Model
from riskloom.schema import SCORE
from riskloom.sources.keyed_table import KeyedTable, Store
from riskloom.streaming.runner import StreamRunner
from riskloom.streaming.scoring import score_with_event_time


def hourly_table(path: str) -> KeyedTable:
    """Return the table of application count, mean score and requested credit per hour and band."""
    schema = {
        "hour_start": "timestamp_ntz",
        "risk_band": "string",
        "applications": "bigint",
        f"mean_{SCORE}": "double",
        "credit_sum": "double",
    }
    return KeyedTable(path, schema, ["hour_start", "risk_band"])


def start_hourly_monitor(
    messages_df: DataFrame, model: Model, hourly_store: Store, runner: StreamRunner
) -> StreamingQuery:
    """Start the query that upserts hourly aggregates.

    There is no watermark, so a message counts toward its event hour however late it arrives. State
    grows by four rows per hour, regardless of message volume.
    """
    band_col = F.expr(get_band_field(SCORE)).alias("risk_band")
    hourly_df = (
        score_with_event_time(messages_df, model)
        .groupBy(F.window("happened_at", "1 hour"), band_col)
        .agg(
            F.count("*").alias("applications"),
            F.avg(SCORE).alias(f"mean_{SCORE}"),
            F.sum(F.expr(finite_or_default("amt_credit"))).alias("credit_sum"),
        )
        .withColumn("hour_start", F.col("window.start"))
    )
    return runner.start(hourly_df.drop("window"), hourly_store.upsert, mode="update")
