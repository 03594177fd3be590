"""Queries for decoding, validating, enriching and publishing application messages."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import aggregate, extend, project
from riskloom.functions.times import parse_iso_time
from riskloom.operators import messages, stand_ins
from riskloom.plans.intake import publish_applications, run_intake, validate_requests
from riskloom.plans.serving import look_up_scores
from riskloom.queries.inputs import (
    backfill_runner,
    read_portfolio,
    read_messages,
    read_model,
)
from riskloom.schema import EVENT_FIELDS, ID, POSITION, REQUEST_FIELDS, SCORE
from riskloom.sources.score_stores import ScoreStore, score_log
from riskloom.sources.scratch import create_scratch_folder
from riskloom.sources.tables import ParquetTable, read_table
from riskloom.sources.topics import FolderTopic, Start
from riskloom.streaming.delivery import ScoreSinks
from riskloom.streaming.scoring import (
    ARRIVAL_TIME_COLUMN,
    create_rejected_message_log,
    start_scoring,
)


def decode_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into the scorer's 18 typed fields, with nulls for malformed data."""
    return messages.decode_applications(read_messages(spark, data_dir))


def validate_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request's field types and return its status and any rejection reason."""
    folder = create_scratch_folder(spark)
    accepted_table = ParquetTable(f"{folder}/accepted")
    rejected_table = ParquetTable(f"{folder}/rejected")
    validate_requests(read_messages(spark, data_dir), accepted_table, rejected_table)
    results = accepted_table.read(spark).unionByName(
        rejected_table.read(spark), allowMissingColumns=True
    )
    columns = {
        "accepted": "reason IS NULL",
        "reason": "reason",
        "bad_fields": "bad_fields",
    }
    return project(results, POSITION, columns)


def application_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich accepted requests from stored applications and return the published events."""
    published = _run_intake_to_topic(
        spark, data_dir, create_scratch_folder(spark)
    ).read(spark)
    keyed_events = extend(published, {"event_key": messages.decode_utf8("msg_key")})
    return messages.decode_applications(
        keyed_events, [*POSITION, "event_key"], REQUEST_FIELDS, True
    )


def application_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the test applications and return the messages with their decoded scoring fields."""
    topic = FolderTopic(create_scratch_folder(spark))
    publish_applications(read_table(spark, data_dir, "test_applications"), topic)
    decoded = messages.decode_applications(topic.read(spark), ["msg_key", "msg_value"])
    string_columns = {
        name: messages.decode_utf8(name) for name in ("msg_key", "msg_value")
    }
    return project(
        decoded, [], {**string_columns, **{name: name for name in EVENT_FIELDS}}
    )


def request_to_risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the real-time pipeline end to end, from raw requests to each applicant's risk band lookup."""
    folder = create_scratch_folder(spark)
    runner = backfill_runner(folder)
    events = _run_intake_to_topic(spark, data_dir, folder).subscribe(
        spark, runner.checkpoint, Start.EARLIEST
    )
    log = score_log(f"{folder}/log")
    store = ScoreStore(create_scratch_folder(spark))
    sinks = ScoreSinks(
        log=log,
        store=store,
        rejects=create_rejected_message_log(f"{folder}/without_id"),
    )
    start_scoring(
        events, read_model(spark, data_dir), sinks, runner, ARRIVAL_TIME_COLUMN
    ).awaitTermination()

    request_counts = aggregate(log.read(spark), [ID], {"requests": "count(*)"})
    report = request_counts.join(look_up_scores(spark, store, request_counts), ID)
    output_columns = {"ts": parse_iso_time("ts_text"), "risk_band": "risk_band"}
    return project(report, [ID, "requests", SCORE], output_columns)


def fill_absent_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add placeholder values to each message for the 50 missing inputs with column-specific ranges."""
    fields = {name: EVENT_FIELDS[name] for name in (ID, "amt_credit")}
    events = messages.decode_applications(read_messages(spark, data_dir), fields=fields)
    return stand_ins.fill_absent_columns(events, stand_ins.COLUMN_RULES)


def fill_by_name_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add placeholder values for the served model's other missing inputs, matching rules by column name."""
    rules = stand_ins.match_rules_by_name(
        stand_ins.get_numerics_without_rules(read_model(spark, data_dir).features)
    )
    events = messages.decode_applications(read_messages(spark, data_dir))
    filled = stand_ins.fill_absent_columns(events, rules)
    return filled.drop(*(name for name in EVENT_FIELDS if name != ID))


def _run_intake_to_topic(
    spark: SparkSession, data_dir: str, folder: str
) -> FolderTopic:
    portfolio = read_portfolio(spark, data_dir)
    topic = FolderTopic(f"{folder}/events")
    rejected_table = ParquetTable(f"{folder}/rejected")
    run_intake(
        read_messages(spark, data_dir),
        [portfolio.test, portfolio.train],
        topic,
        rejected_table,
        ARRIVAL_TIME_COLUMN,
    )
    return topic
