"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.files import STRICT_READ, SharedPath

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")

# Keep files small so that many tasks can read a single partition of a large table in parallel.
_ROWS_PER_FILE = 50_000


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    scratch_dir = SharedPath(
        spark, f"{get_shared_folder(spark)}/riskloom-{uuid.uuid4().hex}"
    )
    scratch_dir.mkdir()
    scratch_dir.delete_on_exit()
    return scratch_dir.uri()


def _write_and_reload(rows: DataFrame, scratch_dir: str) -> DataFrame:
    path = f"{scratch_dir}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).options(**STRICT_READ).parquet(path)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, so it is computed once and survives executor loss."""
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a directory from :func:`create_scratch_folder` and delete it when the context exits."""
    scratch_dir = create_scratch_folder(spark)
    try:
        yield scratch_dir
    finally:
        SharedPath(spark, scratch_dir).delete()


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like :func:`materialize` for temporary tables.

    The tables are deleted when the context exits, so results used afterwards must not depend on them.
    """
    with working_folder(spark) as scratch_dir:
        yield lambda rows: _write_and_reload(rows, scratch_dir)


@contextmanager
def working_parts(rows: DataFrame, part: str) -> Iterator[DataFrame]:
    """Yield ``rows`` as a temporary table partitioned by ``part``, to enable partition pruning."""
    with working_folder(rows.sparkSession) as scratch_dir:
        path = f"{scratch_dir}/rows"
        rows.write.partitionBy(part).option(
            "maxRecordsPerFile", _ROWS_PER_FILE
        ).parquet(path)
        yield rows.sparkSession.read.schema(rows.schema).options(**STRICT_READ).parquet(
            path
        )


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike :func:`materialize`, this preserves partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_shared_folder(rows.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()
