"""Helpers for building small inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.sql import to_ddl
from riskloom.runtime import session_settings
from riskloom.schema import MESSAGE

NAN, INF = math.nan, math.inf
BASE_TIMESTAMP = datetime(2025, 3, 1, 12)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [[] for _ in arrow_schema]
    return spark.createDataFrame(
        pa.table([list(c) for c in columns], schema=arrow_schema), spark_schema
    )


def make_messages_df(
    spark: SparkSession, *payloads: dict | str | bytes | None
) -> DataFrame:
    """Create one message per payload on a single topic partition, one minute apart."""

    def serialize(payload: dict | str | bytes | None) -> bytes | None:
        text = json.dumps(payload) if isinstance(payload, dict) else payload
        return text.encode() if isinstance(text, str) else text

    rows = [
        (timestamp_at_minute(n), 0, n, None, serialize(payload))
        for n, payload in enumerate(payloads)
    ]
    return table(spark, to_ddl(MESSAGE), rows)


def make_booster_stump(
    slot: int = 1, objective: str = "binary:logistic", split_type: int = 0
) -> str:
    """Return booster JSON with base score 0.2 and one split at 0.5: -1 for left, 1 for right or missing."""
    tree = {
        "left_children": [1, -1, -1],
        "right_children": [2, -1, -1],
        "split_indices": [slot, 0, 0],
        "split_conditions": [0.5, -1, 1],
        "default_left": [0, 0, 0],
        "split_type": [split_type, 0, 0],
    }
    learner = {
        "objective": {"name": objective},
        "learner_model_param": {"base_score": "[2E-1]"},
        "gradient_booster": {"name": "gbtree", "model": {"trees": [tree]}},
    }
    return json.dumps({"learner": learner})


def timestamp_at_minute(minute: int) -> datetime:
    return BASE_TIMESTAMP + timedelta(minutes=minute)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def evaluate_expression(
    spark: SparkSession, expression: str, data_type: str, values: Sequence
) -> list:
    """Evaluate a SQL expression over column ``x`` for each value, preserving input order."""
    df = table(spark, f"n int, x {data_type}", enumerate(values))
    return [result for _, result in sorted(df.selectExpr("n", expression).collect())]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point summation order."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        mismatches = [
            (a, b)
            for a, b in zip(actual_row, expected_row, strict=True)
            if not _values_match(a, b)
        ]
        assert not mismatches, f"{mismatches} in {actual_row}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else str(path)
        connection.read_parquet(files).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df.collect(), expected.fetchall())


def compute_pairwise_auc(
    labels: Sequence[float], scores: Sequence[float]
) -> float | None:
    """Compute ROC AUC by comparing every positive (defaulted) loan with every negative (repaid) one."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((1 + np.sign(differences)).mean() / 2) if differences.size else None


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_jobs_in_group(spark: SparkSession, job_group: str) -> int:
    """Return the number of Spark jobs started in a job group."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metrics = node.metrics()
        children = node.children()
        node_records = (
            metrics.apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
    return sum_shuffle_records(execution.executedPlan())


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value) -> tuple:
        if value is None or value != value:
            return (0, value is None)
        return (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])
