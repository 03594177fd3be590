"""Open sources and sinks from command-line location strings.

=========  ==========================================================================
table      a Parquet path, or ``jdbc:<url>#<table>``
topic      a directory, or ``kafka://<host:port,...>/<topic>``
store      a directory, or ``hbase://<host:port>/<table>``
model      a model directory for its best model, ``<dir>#<name>`` for a named model,
           ``<table>.parquet#<name>`` for a model in a table of saved boosted trees,
           or the directory of an externally trained Spark ML model
=========  ==========================================================================

Database credentials come from ``RISKLOOM_JDBC_USER`` and ``RISKLOOM_JDBC_PASSWORD``, which keeps
them out of process listings. ``RISKLOOM_JDBC_DRIVER`` sets the JDBC driver class when it cannot be
inferred from the URL.
"""

import os
from collections.abc import Callable
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from riskloom.operators.classifiers import Model
from riskloom.sources.files import SharedPath
from riskloom.sources.imported_models import import_model
from riskloom.sources.key_value import HBaseConnection
from riskloom.sources.models import SERVED_MODEL, ModelFolder, load_saved_model
from riskloom.sources.score_stores import CellStore, ScoreStore
from riskloom.sources.tables import JdbcTable, Log, ParquetTable, Table
from riskloom.sources.topics import BATCH_CAP, FolderTopic, KafkaTopic, Topic

_JDBC_VARIABLES = {
    option: f"RISKLOOM_JDBC_{option.upper()}"
    for option in ("user", "password", "driver")
}
_THRIFT_PORT = 9090


def open_table(location: str) -> Table:
    """Open a Parquet or JDBC table."""
    return (
        _open_jdbc(location) if location.startswith("jdbc:") else ParquetTable(location)
    )


def open_log(location: str, log_factory: Callable[[str], Log]) -> Log:
    """Open a JDBC table as a log, or call ``log_factory`` for any other location."""
    return (
        _open_jdbc(location) if location.startswith("jdbc:") else log_factory(location)
    )


def open_topic(location: str, batch_cap: int | None = None) -> Topic:
    """Open a Kafka or file-based topic. Kafka topics always have a batch size limit."""
    url = urlsplit(location)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.strip("/"), batch_cap or BATCH_CAP)
    return FolderTopic(location, batch_cap)


def open_store(location: str) -> ScoreStore | CellStore:
    """Open a latest-score store backed by HBase or Parquet."""
    url = urlsplit(location)
    if url.scheme == "hbase":
        port = url.port or _THRIFT_PORT
        table = url.path.strip("/")
        return CellStore(partial(HBaseConnection, url.hostname, port, table))
    return ScoreStore(location)


def open_model(spark: SparkSession, location: str) -> Model:
    """Load a fitted model or a saved tree ensemble."""
    path, _, name = location.partition("#")
    if path.rstrip("/").endswith(".parquet"):
        return load_saved_model(ParquetTable(path).read(spark), name or SERVED_MODEL)
    if SharedPath(spark, f"{path}/stages").exists():
        return import_model(spark, path)
    return (
        ModelFolder(path).load(name) if name else ModelFolder(path).load_winner(spark)
    )


def _open_jdbc(location: str) -> JdbcTable:
    url, _, table = location.rpartition("#")
    if not url or not table:
        raise ValueError("name a database table as jdbc:<url>#<table>")
    options = {
        option: os.environ[name]
        for option, name in _JDBC_VARIABLES.items()
        if name in os.environ
    }
    return JdbcTable(url, table, options)
