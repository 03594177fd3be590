"""Tests for tables, logs, topics and stores."""

import math
import sys
import uuid
from functools import partial
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from riskloom.operators.score_cells import CELLS, decode_score_cells, scan_rows
from riskloom.plans.book import preview
from riskloom.plans.serving import look_up_scores
from riskloom.queries import scores as queries
from riskloom.schema import LOG_ORDER, SCORE_FIELDS
from riskloom.sources import locations
from riskloom.sources.key_value import (
    HBaseConnection,
    JournalConnection,
    Put,
    deliver_puts,
    read_journal,
)
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.score_stores import CellExport, CellStore, ScoreStore
from riskloom.sources.scratch import (
    create_scratch_folder,
    get_shared_folder,
    working_tables,
)
from riskloom.sources.tables import (
    ExistingTable,
    JdbcTable,
    MicroBatch,
    ParquetLog,
    ParquetTable,
)
from tests.support import (
    BASE_TIMESTAMP,
    timestamp_at_minute,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

SCORES_SCHEMA = "log_seq long, sk_id_curr long, pd_1 double, ts timestamp_ntz"
CELL_VERSIONS_SCHEMA = (
    "row_key string, cell_name string, written_at timestamp_ntz, cell_value string"
)


@pytest.fixture
def database_table(spark, tmp_path):
    """Return a JDBC table in an embedded in-memory Derby database, so no server is needed."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return JdbcTable(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", "scores")


def ids(spark, *values):
    return table(spark, "sk_id_curr long", [(value,) for value in values])


def make_session(master: str, shared_dir: str | None):
    session = MagicMock(
        **{"conf.get.return_value": shared_dir, "sparkContext.master": master}
    )
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_folder_is_under_configured_shared_folder(spark):
    assert get_shared_folder(make_session("yarn", "hdfs:///shared")) == "hdfs:///shared"
    assert get_shared_folder(spark) in create_scratch_folder(spark)


def test_shared_folder_is_required_except_in_local_mode():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_session("yarn", None))
    local_session = make_session("local[2]", None)
    get_shared_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as materialize:
        (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert Path.from_uri(file).exists()
    assert not Path.from_uri(file).exists()


def test_overwrite_replaces_all_rows(spark, tmp_path, database_table):
    for destination in (ParquetTable(str(tmp_path / "scores")), database_table):
        destination.overwrite(ids(spark, 1, 2))
        destination.overwrite(ids(spark, 9, 7, 8))
        assert collect_sorted_rows(preview(spark, destination, rows=2)) == [
            (7, 3),
            (8, 3),
        ]


def test_log_append_is_idempotent_per_stream_and_batch(spark, tmp_path, database_table):
    for log in (
        ParquetLog(str(tmp_path / "log"), {"sk_id_curr": "bigint"}),
        database_table,
    ):
        log.append(ids(spark, 1, 1), MicroBatch("first", 0, 2))
        log.append(ids(spark, 1, 1), MicroBatch("first", 0, 2))
        log.append(ids(spark, 1), MicroBatch("second", 0, 1))
        assert collect_sorted_rows(log.read(spark)) == [
            (1, "first", 0),
            (1, "first", 0),
            (1, "second", 0),
        ]


def test_append_to_existing_table_preserves_schema(
    spark, tmp_path, database_table, monkeypatch
):
    monkeypatch.setenv("RISKLOOM_JDBC_DRIVER", "org.apache.derby.jdbc.EmbeddedDriver")
    table_with_driver = locations.open_table(
        f"{database_table.url}#{database_table.name}"
    )
    assert table_with_driver.options["driver"].endswith("EmbeddedDriver")
    for stream_id, destination in enumerate(
        [ParquetTable(str(tmp_path / "scores")), table_with_driver]
    ):
        destination.overwrite(
            table(
                spark,
                SCORES_SCHEMA,
                [(0, 5, 0.1, BASE_TIMESTAMP), (0, None, None, None)],
            ).drop("log_seq")
        )
        log = ExistingTable(destination, SCORE_FIELDS, str(tmp_path))
        for _ in range(2):
            log.append(
                table(spark, SCORES_SCHEMA, [(1, 5, 0.1, BASE_TIMESTAMP)]),
                MicroBatch(str(stream_id), 0, 1),
            )
        assert log.read(spark).columns == list(SCORE_FIELDS)
        assert collect_sorted_rows(log.read(spark)) == [
            (None, None, None),
            (5, 0.1, BASE_TIMESTAMP),
            (5, 0.1, BASE_TIMESTAMP),
        ]


def test_jdbc_append_completes_partially_written_batch(spark, database_table):
    rows = [
        (1, 5, 0.1, BASE_TIMESTAMP),
        (2, 5, 0.1, None),
        (3, 6, 0.2, BASE_TIMESTAMP.replace(microsecond=1)),
    ]
    database_table.append(
        table(spark, SCORES_SCHEMA, rows[1:]), MicroBatch("stream", 4, 3)
    )
    database_table.append(table(spark, SCORES_SCHEMA, rows), MicroBatch("stream", 4, 3))
    assert (
        collect_sorted_rows(
            database_table.read(spark), "log_seq", "sk_id_curr", "pd_1", "ts"
        )
        == rows
    )


def test_upsert_keeps_highest_sequence_regardless_of_arrival_order(spark, tmp_path):
    store = ScoreStore(str(tmp_path), LOG_ORDER)
    assert store.read(spark).isEmpty()
    store.load(
        table(
            spark,
            SCORES_SCHEMA,
            [(99, 1, 0.9, BASE_TIMESTAMP), (99, 2, 0.8, BASE_TIMESTAMP)],
        )
    )
    store.upsert(
        table(
            spark,
            SCORES_SCHEMA,
            [(7, 1, 0.1, None), (6, 1, 0.2, timestamp_at_minute(5))],
        )
    )
    earlier_df = store.read(spark)
    store.upsert(
        table(
            spark,
            SCORES_SCHEMA,
            [(3, 1, 0.3, timestamp_at_minute(9)), (4, 3, 0.4, BASE_TIMESTAMP)],
        )
    )
    store.upsert(table(spark, SCORES_SCHEMA, [(4, 3, 0.0, BASE_TIMESTAMP)]))
    stored_rows = collect_sorted_rows(store.read(spark), "sk_id_curr", "pd_1", "ts")
    assert stored_rows == [
        (1, 0.1, None),
        (2, 0.8, BASE_TIMESTAMP),
        (3, 0.0, BASE_TIMESTAMP),
    ]
    assert earlier_df.count() == 2


def test_snapshots_preserve_rows_and_bound_folder_count(spark, tmp_path):
    def open_table():
        return KeyedTable(
            str(tmp_path), {"id": "bigint", "value": "bigint"}, ["id"], max_folders=3
        )

    open_table().upsert(spark.range(20_000).selectExpr("id", "xxhash64(id) AS value"))
    keyed_table, folder_counts = open_table(), []
    for step in range(10):
        updates_df = table(spark, "id long, value long", [(0, step), (-1 - step, step)])
        keyed_table.upsert(updates_df, MicroBatch("s", step, 2))
        folder_counts.append(len(list(tmp_path.glob("generation=*/version=*"))))
    open_table().upsert(
        table(spark, "id long, value long", [(0, 99)]), MicroBatch("s", 9, 1)
    )
    assert max(folder_counts) == folder_counts[5] == folder_counts[9] == 9

    assert keyed_table.superseded(spark) == [
        f"{tmp_path}/generation={generation}" for generation in (0, 3)
    ]
    assert all("generation=4" in file for file in keyed_table.read(spark).inputFiles())
    assert keyed_table.read(spark).count() == 20_010
    assert collect_sorted_rows(keyed_table.read(spark).filter("id <= 0")) == [
        *((-1 - n, n) for n in range(9, -1, -1)),
        (0, 9),
    ]


def test_uncommitted_upsert_is_invisible_and_can_be_replayed(spark, tmp_path):
    keyed_table = KeyedTable(str(tmp_path), {"sk_id_curr": "bigint"}, ["sk_id_curr"])
    keyed_table.upsert(ids(spark, 1), MicroBatch("s", 0, 1))
    keyed_table.upsert(ids(spark, 2), MicroBatch("s", 1, 2))
    next(tmp_path.glob("*/version=1/*/_SUCCESS")).unlink()
    assert collect_sorted_rows(keyed_table.read(spark)) == [(1,)]
    keyed_table.upsert(ids(spark, 2, 3), MicroBatch("s", 1, 2))
    assert collect_sorted_rows(keyed_table.read(spark)) == [(1,), (2,), (3,)]


def test_decode_uses_latest_cell_version_and_requires_canonical_id(spark):
    def make_score_cell(row_key, value, minute=0):
        return row_key, "score:pd_1", timestamp_at_minute(minute), value

    cells = [
        make_score_cell("1", "0.2"),
        make_score_cell("1", " 3e-1 ", minute=1),
        ("1", "meta:ts", BASE_TIMESTAMP, "pending"),
        make_score_cell("2", "0.2"),
        make_score_cell("2", "nan", minute=1),
        make_score_cell("-3", "1.5"),
        ("4", "meta:ts", BASE_TIMESTAMP, ""),
        ("4", "SCORE:pd_1", BASE_TIMESTAMP, "0.1"),
        *(
            make_score_cell(key, "0.5")
            for key in ("05", "+5", "5 ", "5.0", "None", "-0", str(2**63))
        ),
    ]
    decoded_df = decode_score_cells(table(spark, CELL_VERSIONS_SCHEMA, cells))
    assert collect_sorted_rows(decoded_df) == [(-3, 1.5, None), (1, 0.3, "pending")]


def test_scan_uses_byte_order_and_includes_unscored_rows(spark):
    cells_df = table(
        spark,
        CELL_VERSIONS_SCHEMA,
        [(key, "meta:note", BASE_TIMESTAMP, "") for key in ("9", "10", "100", "10")],
    )
    assert collect_sorted_rows(scan_rows(cells_df, 2)) == [
        ("10", 1, None, None),
        ("100", 2, None, None),
    ]


def test_single_applicant_lookup_pushes_down_filter(spark, tmp_path):
    store = ScoreStore(str(tmp_path / "store"), LOG_ORDER)
    for row in [(1, 5, 0.9, BASE_TIMESTAMP), (2, 5, 0.40004, timestamp_at_minute(1))]:
        store.upsert(table(spark, SCORES_SCHEMA, [row]))
    result_df = look_up_scores(spark, store, 5)
    assert "EqualTo(sk_id_curr,5)" in get_physical_plan(result_df)
    display_rows = collect_sorted_rows(
        result_df, "found", "risk_band", "percent", "shown_time"
    )
    assert display_rows == [(True, "medium", 40.0, "12:01:00 1/3/2025")]
    assert collect_sorted_rows(look_up_scores(spark, store, 6)) == [
        (6, False, *[None] * 7)
    ]


def test_lookup_raises_on_storage_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        look_up_scores(spark, ScoreStore(str(tmp_path / "nowhere")), 5)
    # Simulate a corrupt Parquet file.
    (tmp_path / "cells.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(Exception, match="cells.parquet"):
        look_up_scores(
            spark, CellExport(ParquetTable(str(tmp_path / "cells.parquet"))), 5
        ).collect()


def test_each_logged_score_is_encoded_as_one_put(spark, rough_dir):
    rows_by_seq = {
        row["log_seq"]: row
        for row in pq.read_table(f"{rough_dir}/score_log.parquet").to_pylist()
    }
    puts = queries.encode_score_cells(spark, rough_dir).collect()
    assert sorted(put.log_seq for put in puts) == sorted(rows_by_seq)
    for put in puts:
        _, applicant_id, score, timestamp = rows_by_seq[put.log_seq].values()
        assert (put.row_key, put.ts_text) == (
            str(applicant_id),
            timestamp.isoformat() if timestamp else "",
        )
        if score is None or math.isfinite(score):
            assert float(put.score_text) == put.score_value == (score or 0.0)
        else:
            assert (put.score_text, put.score_value) == (str(score), None)


def test_deliver_puts_respects_batch_size_and_closes_connection_on_failure(
    spark, tmp_path
):
    call_log_path = str(tmp_path / "calls")

    class FailingConnection:
        def send(self, puts):
            with open(call_log_path, "a") as file:
                file.write(f"{len(puts)} ")
            if len(puts) < 4:
                raise ConnectionError("the store went away")

        def close(self):
            with open(call_log_path, "a") as file:
                file.write("closed")

    df = table(
        spark,
        "row_key string, score_text string, ts_text string",
        [("1", "0.5", "")] * 10,
    )
    with pytest.raises(PythonException, match="went away"):
        deliver_puts(df.coalesce(1), CELLS, FailingConnection, batch_size=4)
    assert Path(call_log_path).read_text() == "4 4 2 closed"


def test_cell_store_writes_only_latest_score_per_applicant(spark, tmp_path):
    store = CellStore(partial(JournalConnection, str(tmp_path)), LOG_ORDER)
    store.upsert(
        table(
            spark,
            SCORES_SCHEMA,
            [(2, 5, 0.25, BASE_TIMESTAMP), (1, 5, 0.75, timestamp_at_minute(1))],
        )
    )
    (put,) = (
        read_journal(spark, str(tmp_path))
        .selectExpr("row_key", "map_entries(cells)")
        .collect()
    )
    assert put == (
        b"5",
        [(b"score:pd_1", b"0.25"), (b"meta:ts", b"2025-03-01T12:00:00")],
    )


def test_cell_store_supports_bulk_lookups_and_propagates_errors(spark):
    class StubConnection:
        def fetch(self, row_keys, cells):
            if b"13" in row_keys:
                raise ConnectionError("the store went away")
            return {
                b"1": {b"score:pd_1": b"0.7"},
                b"2": {b"score:pd_1": b"junk", b"meta:ts": b""},
            }

        def close(self):
            pass

    store = CellStore(StubConnection, batch_size=2)
    result_df = look_up_scores(spark, store, ids(spark, 1, 1, 2, 3))
    assert collect_sorted_rows(result_df, "sk_id_curr", "risk_band", "shown_time") == [
        (1, "high", "-"),
        (2, None, None),
        (3, None, None),
    ]
    with pytest.raises(Exception, match="went away"):
        look_up_scores(spark, store, 13).collect()


def test_hbase_connection_sends_one_batch_per_call(monkeypatch):
    client = MagicMock()
    monkeypatch.setitem(sys.modules, "happybase", client)
    connection = HBaseConnection("cells.example", 9090, "scores")
    connection.send([Put(b"5", {b"score:pd_1": b"0.25"}, None)])
    connection.close()
    batch = client.Connection().table().batch().__enter__()
    batch.put.assert_called_once_with(b"5", {b"score:pd_1": b"0.25"})
    client.Connection().close.assert_called_once()
