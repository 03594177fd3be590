"""Tests for streaming jobs across multiple micro-batches, including restarts and failure recovery."""

import logging
import os
import time
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.operators.features import NumericFeature
from riskloom.operators.history import installment_features
from riskloom.operators.messages import decode_applications
from riskloom.operators.stand_ins import with_synthetic_features
from riskloom.operators.tree_batches import Split
from riskloom.operators.tree_ensemble import TreeEnsemble
from riskloom.queries import streams_sql
from riskloom.queries.inputs import read_messages, read_model
from riskloom.schema import LOG_ORDER, POSITION
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.score_stores import ScoreStore, score_log
from riskloom.sources.tables import ParquetLog
from riskloom.streaming.backlog import ARCHIVED_MESSAGE, start_archiving, work_off
from riskloom.streaming.band_alerts import ALERT, start_band_alerts
from riskloom.streaming.delivery import ScoreSinks
from riskloom.streaming.drills import (
    HaltingRunner,
    PlannedOutage,
    restart_after_failure,
)
from riskloom.streaming.event_time import LatestScoresByEventTime
from riskloom.streaming.hourly import hourly_table, start_hourly_monitor
from riskloom.streaming.installments import InstallmentFeatures
from riskloom.streaming.replay import replay_in_order, stream_backlog
from riskloom.streaming.resends import application_table, start_dropping_resends
from riskloom.streaming.runner import StreamRunner
from riskloom.streaming.scoring import start_scoring
from tests.support import (
    NAN,
    assert_matches_sql,
    assert_same_rows,
    count_jobs_in_group,
    make_messages_df,
    timestamp_at_minute,
    collect_sorted_rows,
    table,
)

# Predicts 0.5, or approximately 1 when amt_credit or debt is at least 100.
MODEL = TreeEnsemble(
    "tiny",
    [NumericFeature("amt_credit", 0.0), NumericFeature("debt", 0.0)],
    [Split(0, 100.0, True, 0.0, 30.0), Split(1, 100.0, True, 0.0, 30.0)],
)
APPROX_ONE = pytest.approx(1.0)


def replay_batches(batches, input_dir, start_query):
    """Append each batch to the input directory and restart the query to process it."""
    for batch_df in batches:
        batch_df.write.mode("append").parquet(input_dir)
        start_query(
            batch_df.sparkSession.readStream.schema(batch_df.schema).parquet(input_dir)
        ).awaitTermination()


@pytest.fixture
def reports():
    return []


@pytest.fixture
def runner(tmp_path, reports):
    return StreamRunner(f"{tmp_path}/checkpoint", interval=None, report=reports.append)


@pytest.fixture
def jumbled(spark, rough_dir):
    """Split the sample messages into three out-of-order batches."""
    messages_df = read_messages(spark, rough_dir)
    return [
        messages_df.filter(f"pmod(hash(msg_offset), 3) = {bucket}")
        for bucket in range(3)
    ]


@pytest.fixture
def crash_once(monkeypatch):
    """Return a helper that fails the upsert of batch 1 once for the keyed table with a given path suffix."""

    def inject_failure(path_suffix: str, after_writing: bool) -> list:
        original_upsert = KeyedTable.upsert
        failed_batches = []

        def failing_upsert(self, df, batch=None):
            should_fail = (
                batch.batch_id == 1
                and self.path.endswith(path_suffix)
                and not failed_batches
            )
            if after_writing or not should_fail:
                original_upsert(self, df, batch)
            if should_fail:
                failed_batches.append(batch)
                raise PlannedOutage()

        monkeypatch.setattr(KeyedTable, "upsert", failing_upsert)
        return failed_batches

    return inject_failure


def test_restart_after_halt_processes_remaining_backlog(spark, tmp_path, reports):
    backlog_df = stream_backlog(
        make_messages_df(spark, *({"SK_ID_CURR": n} for n in range(10))), "msg_offset"
    )
    runner = HaltingRunner(f"{tmp_path}/checkpoint", None, reports.append)
    log = score_log(f"{tmp_path}/log")
    with pytest.raises(StreamingQueryException, match="halted"):
        start_scoring(backlog_df, MODEL, ScoreSinks(log), runner).awaitTermination()
    assert 0 < log.read(spark).count() < 10
    start_scoring(backlog_df, MODEL, ScoreSinks(log), runner).awaitTermination()
    assert collect_sorted_rows(log.read(spark), "sk_id_curr") == [
        (n,) for n in range(10)
    ]
    assert sum(batch.row_count for batch in reports) == 10


def test_ordered_replay_delivers_each_row_once_in_ascending_ranges(
    spark, tmp_path, runner
):
    positions = [None, *(n * 7 % 120 for n in range(120))]
    table(spark, "at long", zip(positions)).write.parquet(f"{tmp_path}/rows")
    batches = []

    def start_query(stream_df):
        return runner.start(
            stream_df,
            lambda df, batch: batches.append(
                [position for (position,) in collect_sorted_rows(df)]
            ),
        )

    replay_in_order(spark, f"{tmp_path}/rows", "at", start_query, min_batches=12)
    assert len(batches) == 12 and batches[-1].pop(0) is None
    assert sum(batches, []) == list(range(120))


def test_empty_batch_is_not_written_or_reported(spark, tmp_path, runner, reports):
    archive = ParquetLog(f"{tmp_path}/archive", ARCHIVED_MESSAGE)
    replay_batches(
        [make_messages_df(spark)],
        f"{tmp_path}/in",
        lambda stream_df: start_archiving(stream_df, archive, runner),
    )
    assert (tmp_path / "checkpoint/commits/0").exists()
    assert not reports and not (tmp_path / "archive").exists()


def test_rate_limited_backlog_resumes_from_checkpoint(spark, tmp_path):
    backlog_df = make_messages_df(spark, *"abcdefg")
    batches = []
    runner = HaltingRunner(f"{tmp_path}/checkpoint", interval=None)
    process_backlog = partial(
        work_off,
        backlog_df,
        lambda df, batch: batches.append(collect_sorted_rows(df, "msg_offset")),
        runner,
        3,
    )
    with pytest.raises(StreamingQueryException, match="halted"):
        process_backlog()
    process_backlog()
    process_backlog()
    assert batches == [[(0,), (1,), (2,)], [(3,), (4,), (5,)], [(6,)]]


def test_rate_limiting_runs_no_extra_spark_jobs_between_batches(spark, tmp_path):
    job_counts = []

    def record_job_count(df, batch):
        job_group = spark.sparkContext.getLocalProperty("spark.jobGroup.id")
        job_counts.append(count_jobs_in_group(spark, job_group))

    work_off(
        make_messages_df(spark, *"abcdefg"),
        record_job_count,
        StreamRunner(f"{tmp_path}/checkpoint", None),
        2,
    )
    assert len(job_counts) == 4 and len(set(job_counts)) == 1


def test_rate_limited_backlog_spans_folders_and_resumes_with_new_batch_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("riskloom.streaming.backlog._MESSAGES_PER_FOLDER", 3)
    backlog_df = make_messages_df(spark, *"abcdefghi")
    batches = []
    runner = HaltingRunner(f"{tmp_path}/checkpoint", interval=None)

    def record_batch(df, batch):
        batches.append(
            (
                batch.row_count,
                [offset for (offset,) in collect_sorted_rows(df, "msg_offset")],
            )
        )

    with pytest.raises(StreamingQueryException, match="halted"):
        work_off(backlog_df, record_batch, runner, 2)
    work_off(backlog_df, record_batch, runner, 4)
    work_off(
        make_messages_df(spark),
        record_batch,
        StreamRunner(f"{tmp_path}/empty", None),
        4,
    )
    assert batches == [(2, [0, 1]), (2, [2, 3]), (4, [4, 5, 6, 7]), (1, [8])]


def test_deduplication_skips_scoring_duplicates_and_uses_rocksdb_state_store(
    spark, tmp_path, runner
):
    messages_df = make_messages_df(spark, *({"SK_ID_CURR": n} for n in (1, 1, 1, 2)))
    scored_rows = []
    queries = []
    sink = SimpleNamespace(
        upsert=lambda df, batch: scored_rows.extend(
            collect_sorted_rows(df, "msg_offset", "pd_1")
        )
    )

    def start_query(stream_df):
        queries.append(start_dropping_resends(stream_df, MODEL, sink, runner))
        return queries[-1]

    replay_batches(
        [messages_df.filter("msg_offset < 2"), messages_df.filter("msg_offset >= 2")],
        f"{tmp_path}/in",
        start_query,
    )
    assert scored_rows == [(0, 0.5), (3, 0.5)]
    assert "rocksdbPutCount" in queries[-1].lastProgress.stateOperators[0].customMetrics
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_deduplicates_across_out_of_order_batches(
    spark, rough_dir, tmp_path, runner, jumbled
):
    applications = application_table(f"{tmp_path}/out")
    model = read_model(spark, rough_dir)
    start_query = partial(
        start_dropping_resends, model=model, applications=applications, runner=runner
    )
    replay_batches(jumbled, f"{tmp_path}/in", start_query)
    deduplicated_df = applications.read(spark).select(
        *POSITION, "arrived_at", "sk_id_curr", "pd_1"
    )
    assert_matches_sql(deduplicated_df, streams_sql.DEDUPLICATED_SCORES, rough_dir)


def test_hourly_windows_stay_open_across_out_of_order_batches(
    spark, rough_dir, tmp_path, runner, jumbled
):
    output_table = hourly_table(f"{tmp_path}/out")
    model = read_model(spark, rough_dir)
    replay_batches(
        jumbled,
        f"{tmp_path}/in",
        lambda stream_df: start_hourly_monitor(stream_df, model, output_table, runner),
    )
    assert_matches_sql(output_table.read(spark), streams_sql.HOURLY_BANDS, rough_dir)


def test_latest_scores_handle_late_events_and_recover_from_failure(
    spark, rough_dir, tmp_path, runner, jumbled, crash_once
):
    failed_batches = crash_once("state", after_writing=True)
    latest_scores = LatestScoresByEventTime(f"{tmp_path}/out")
    model = read_model(spark, rough_dir)

    def start_query(stream_df):
        return restart_after_failure(
            lambda: latest_scores.start(stream_df, model, runner)
        )

    replay_batches(jumbled, f"{tmp_path}/in", start_query)
    assert failed_batches
    assert_matches_sql(
        latest_scores.read(spark), streams_sql.LATEST_BY_EVENT_TIME, rough_dir
    )


@pytest.mark.parametrize("after_writing", [False, True])
def test_replayed_batch_emits_alerts_exactly_once(
    spark, tmp_path, runner, crash_once, after_writing
):
    failed_batches = crash_once("last", after_writing)
    latest_scores = ScoreStore(f"{tmp_path}/last", LOG_ORDER)
    alerts = ParquetLog(f"{tmp_path}/alerts", ALERT)
    batches = [
        [(1, 5, 0.05), (2, None, 0.9)],
        [(4, 5, 0.4), (3, 5, NAN), (5, 6, 0.9)],
        [(6, 5, 0.5), (7, 5, 0.1)],
    ]
    schema = "log_seq long, sk_id_curr long, pd_1 double, ts timestamp_ntz"
    replay_batches(
        [
            table(
                spark, schema, [(*row, timestamp_at_minute(-row[0])) for row in batch]
            )
            for batch in batches
        ],
        f"{tmp_path}/in",
        lambda stream_df: restart_after_failure(
            lambda: start_band_alerts(stream_df, latest_scores, alerts, runner)
        ),
    )
    assert failed_batches
    band_changes = collect_sorted_rows(
        alerts.read(spark), "log_seq", "old_pd_1", "old_band", "new_band"
    )
    assert band_changes == [
        (4, 0.05, "low", "medium"),
        (7, 0.5, "medium", "low-medium"),
    ]


@pytest.mark.parametrize("crashing_table", ["features", "loans"])
def test_replayed_payment_batch_is_counted_exactly_once(
    spark, tmp_path, runner, crash_once, crashing_table
):
    failed_batches = crash_once(crashing_table, after_writing=True)
    schema = (
        "sk_id_prev long, sk_id_curr long, days_instalment int, days_entry_payment int, "
        "amt_instalment double, amt_payment double"
    )
    batches = [
        [
            (10, 1, -30, -25, 100.0, 60.0),
            (20, 2, -9, None, 5.0, None),
            (30, None, -1, -1, 1.0, 1.0),
        ],
        [(10, 1, -30, -25, 100.0, 60.0), (11, 1, -5, -8, NAN, 7.0)],
        [(11, 1, -4, -4, 7.0, 9.0), (10, 2, -2, None, None, None)],
    ]
    features = InstallmentFeatures(f"{tmp_path}/out")
    replay_batches(
        [table(spark, schema, batch) for batch in batches],
        f"{tmp_path}/in",
        lambda stream_df: restart_after_failure(
            lambda: features.start(stream_df, runner)
        ),
    )
    assert failed_batches
    expected_df = installment_features(table(spark, schema, sum(batches, [])))
    assert_same_rows(features.read(spark).collect(), expected_df.collect())
