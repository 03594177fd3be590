"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from riskloom.runtime import build_session, session_settings
from tests.rough_data import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a time zone with daylight saving time, which must not affect any result."""
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tests",
        master="local[*]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory) -> str:
    """Copy the sample tables with extra nulls, duplicates and skew, shuffled across several files."""
    folder = tmp_path_factory.mktemp("rough")
    write_dirty_copy(Path(data_dir), folder)
    return str(folder)


@pytest.fixture
def many_tasks(spark):
    """Disable partition coalescing and auto-broadcast, so small data is partitioned like large data."""
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield
