"""Command-line interface for the jobs. See :mod:`riskloom.sources.locations` for location syntax."""

import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.times import PROCESSING_TIME
from riskloom.operators.families import FULL_GRIDS, QUICK_GRIDS, Grids, grid
from riskloom.operators.history import enrich_with_history, build_feature_blocks
from riskloom.operators.requests import REJECTED_REQUEST
from riskloom.plans import book, intake, serving, training
from riskloom.plans.release import release_model
from riskloom.queries.catalog import all_queries
from riskloom.queries.inputs import read_history
from riskloom.runtime import build_session
from riskloom.schema import LOG_ORDER, SCORE_FIELDS
from riskloom.sources import locations
from riskloom.sources.locations import (
    open_log,
    open_model,
    open_store,
    open_table,
    open_topic,
)
from riskloom.sources.models import ModelFolder
from riskloom.sources.score_stores import CellExport, ScoreStore, score_log
from riskloom.sources.tables import ExistingTable, ParquetLog
from riskloom.sources.topics import Start
from riskloom.streaming.band_alerts import ALERT, start_band_alerts
from riskloom.streaming.delivery import ScoreSinks
from riskloom.streaming.event_time import LatestScoresByEventTime
from riskloom.streaming.hourly import hourly_table, start_hourly_monitor
from riskloom.streaming.installments import InstallmentFeatures
from riskloom.streaming.intake import start_intake
from riskloom.streaming.replay import stream_table
from riskloom.streaming.resends import application_table, start_dropping_resends
from riskloom.streaming.runner import TRIGGER_INTERVAL, StreamRunner
from riskloom.streaming.scoring import (
    ARRIVAL_TIME_COLUMN,
    create_rejected_message_log,
    start_scoring,
)

_CLOCKS = {"processing": PROCESSING_TIME, "arrival": ARRIVAL_TIME_COLUMN}
_GRID_PRESETS = {"full": FULL_GRIDS, "quick": QUICK_GRIDS}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command line and run the selected job, creating a Spark session if none is given."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    args.job(spark or build_session(f"riskloom {args.command}"), args)


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit three classifiers, select the best and write scores for all applicants."""
    training.train_and_score(
        _load_csv_dataset(spark, args),
        ModelFolder(args.models),
        _open_score_tables(args),
    )


def tune(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate parameter grids, select the best model family and write scores for all applicants."""
    model_folder = ModelFolder(args.models)
    training.tune_and_score(
        _load_csv_dataset(spark, args),
        model_folder,
        _open_score_tables(args),
        args.grids,
    )


def release(spark: SparkSession, args: Namespace) -> None:
    """Retrain boosted trees with a saved model's feature layout, and publish them in the same format."""
    feature_blocks = build_feature_blocks(read_history(spark, args.history_tables))
    applications_df = enrich_with_history(
        open_table(args.train).read(spark), feature_blocks
    )
    release_model(
        applications_df,
        open_model(spark, args.like),
        open_table(args.output),
        args.name,
        args.order,
    )


def history(spark: SparkSession, args: Namespace) -> None:
    """Build the per-applicant history features from the six raw tables."""
    serving.store_history(read_history(spark, args.tables), open_table(args.output))


def score(spark: SparkSession, args: Namespace) -> None:
    """Score the entire portfolio with a saved model and overwrite the score tables."""
    portfolio = book.Book(
        open_table(args.train).read(spark), open_table(args.test).read(spark)
    )
    raw_history = (
        read_history(spark, args.history_tables) if args.history_tables else None
    )
    book.score_portfolio(
        portfolio, open_model(spark, args.model), _open_score_tables(args), raw_history
    )


def preview(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a stored score table."""
    book.preview(spark, open_table(args.table)).show(truncate=False)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a table of applications as events."""
    topic = open_topic(args.topic, args.batch_cap)
    intake.publish_applications(open_table(args.table).read(spark), topic)


def take_in(spark: SparkSession, args: Namespace) -> None:
    """Validate, enrich and publish retained requests as a batch, or run as a stream if a checkpoint is set."""
    source_topic = open_topic(args.requests, args.batch_cap)
    output_topic = open_topic(args.topic, args.batch_cap)
    lookup_dfs = [open_table(location).read(spark) for location in args.records]
    timestamp_expr = _CLOCKS[args.clock]
    if args.checkpoint:
        requests_df = source_topic.subscribe(spark, args.checkpoint, args.start)
        reject_log = open_log(
            args.rejects, lambda path: ParquetLog(path, REJECTED_REQUEST)
        )
        start_intake(
            requests_df,
            lookup_dfs,
            output_topic,
            reject_log,
            _create_stream_runner(args),
            timestamp_expr,
        ).awaitTermination()
    else:
        intake.run_intake(
            source_topic.read(spark),
            lookup_dfs,
            output_topic,
            open_table(args.rejects),
            timestamp_expr,
        )


def serve(spark: SparkSession, args: Namespace) -> None:
    """Score the application topic as a stream, writing to a log, a topic and a store."""
    existing_table = args.append_to and ExistingTable(
        open_table(args.append_to), SCORE_FIELDS, args.checkpoint
    )
    sinks = ScoreSinks(
        log=open_log(args.log, score_log) if args.log else existing_table,
        topic=args.topic and open_topic(args.topic),
        store=args.store and open_store(args.store),
        rejects=create_rejected_message_log(args.rejects),
    )
    model = open_model(spark, args.model)
    start_scoring(
        _subscribe(spark, args),
        model,
        sinks,
        _create_stream_runner(args),
        clock=_CLOCKS[args.clock],
        history=args.history and open_table(args.history),
        stand_ins=args.stand_ins,
    ).awaitTermination()


def drop_resends(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate resent applications, keeping one score per application."""
    model = open_model(spark, args.model)
    table = application_table(args.output)
    start_dropping_resends(
        _subscribe(spark, args), model, table, _create_stream_runner(args)
    ).awaitTermination()


def keep_newest(spark: SparkSession, args: Namespace) -> None:
    """Maintain each applicant's latest score by event time."""
    model = open_model(spark, args.model)
    LatestScoresByEventTime(args.output).start(
        _subscribe(spark, args), model, _create_stream_runner(args)
    ).awaitTermination()


def monitor_hours(spark: SparkSession, args: Namespace) -> None:
    """Aggregate application count, mean score and requested credit by event hour and risk band."""
    model = open_model(spark, args.model)
    table = hourly_table(args.output)
    start_hourly_monitor(
        _subscribe(spark, args), model, table, _create_stream_runner(args)
    ).awaitTermination()


def alert_on_bands(spark: SparkSession, args: Namespace) -> None:
    """Stream sequenced scores from a directory, and log an alert whenever an applicant's risk band changes."""
    latest_score_store = ScoreStore(f"{args.output}/last_scores", LOG_ORDER)
    alert_log = ParquetLog(f"{args.output}/alerts", ALERT)
    scores_df = stream_table(spark, args.source, bounded=False)
    start_band_alerts(
        scores_df, latest_score_store, alert_log, _create_stream_runner(args)
    ).awaitTermination()


def follow_payments(spark: SparkSession, args: Namespace) -> None:
    """Stream payments from a directory, and keep the repayment features up to date."""
    InstallmentFeatures(args.output).start(
        stream_table(spark, args.source), _create_stream_runner(args)
    ).awaitTermination()


def rescore(spark: SparkSession, args: Namespace) -> None:
    """Score the retained messages with another model and replace the stored scores."""
    applications_df = serving.get_latest_applications(
        open_topic(args.source).read(spark)
    )
    serving.rescore(
        applications_df, open_model(spark, args.model), open_store(args.store)
    )


def look_up(spark: SparkSession, args: Namespace) -> None:
    """Look up the stored score and risk band for one applicant or a table of applicants."""
    store = open_store(args.store) if args.store else CellExport(open_table(args.cells))
    applicants = open_table(args.ids).read(spark) if args.ids else args.id
    _write_or_show(serving.look_up_scores(spark, store, applicants), args.output)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query or report over a directory of tables."""
    _write_or_show(all_queries()[args.name](spark, args.tables), args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="riskloom",
        epilog=locations.__doc__,
        formatter_class=RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable, required: str = "", optional: str = ""
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in f"{required} {optional}".split():
            subparser.add_argument(
                f"--{option}", required=option in required.split(), metavar="LOCATION"
            )
        return subparser

    training_locations = "train test models train-scores test-scores"
    train_parser = add_command("train", train, training_locations, "history")
    tune_parser = add_command("tune", tune, training_locations, "history")
    tune_parser.add_argument(
        "--grids",
        type=_parse_grids,
        default="full",
        help='full, quick, or JSON such as {"logistic": {"c": [0.1, 1]}}',
    )
    for subparser in (train_parser, tune_parser):
        subparser.add_argument(
            "--multiline", action="store_true", help="values may hold line breaks"
        )

    release_parser = add_command("release", release, "train history-tables like output")
    release_parser.add_argument("--name", default="retrained")
    release_parser.add_argument(
        "--order", type=int, default=1, help="its place among the saved models"
    )
    add_command("history", history, "tables output")
    add_command(
        "score", score, "model train test train-scores test-scores", "history-tables"
    )
    add_command("preview", preview, "table")
    add_command("rescore", rescore, "source model store")

    publish_parser = add_command("publish", publish, "table topic")
    intake_parser = add_command(
        "intake", take_in, "requests topic rejects", "checkpoint"
    )
    intake_parser.add_argument(
        "--records", nargs="*", default=[], help="tables to complete from, best first"
    )
    serve_parser = add_command(
        "serve", serve, "source model checkpoint rejects", "topic store history"
    )
    log_group = serve_parser.add_mutually_exclusive_group()
    log_group.add_argument("--log", help="a log that notes where each score came from")
    log_group.add_argument(
        "--append-to", help="a table of just id, score and time that is already in use"
    )
    serve_parser.add_argument(
        "--stand-ins", action="store_true", help="make up absent model inputs"
    )
    topic_stream_parsers = [
        add_command(name, job, "source model checkpoint output")
        for name, job in (
            ("resends", drop_resends),
            ("newest", keep_newest),
            ("hourly", monitor_hours),
        )
    ]
    file_stream_parsers = [
        add_command(name, job, "source checkpoint output")
        for name, job in (("alerts", alert_on_bands), ("payments", follow_payments))
    ]
    for subparser in (
        publish_parser,
        intake_parser,
        serve_parser,
        *topic_stream_parsers,
    ):
        subparser.add_argument(
            "--batch-cap", type=int, help="most messages in a micro-batch"
        )
    for subparser in topic_stream_parsers:
        subparser.set_defaults(start=Start.EARLIEST)
    for subparser in (intake_parser, serve_parser):
        subparser.add_argument(
            "--start", type=Start, choices=list(Start), default=Start.LATEST
        )
        subparser.add_argument("--clock", choices=_CLOCKS, default="processing")
    for subparser in (
        intake_parser,
        serve_parser,
        *topic_stream_parsers,
        *file_stream_parsers,
    ):
        subparser.add_argument(
            "--interval", default=TRIGGER_INTERVAL, help="time between micro-batches"
        )
        subparser.add_argument(
            "--drain", action="store_true", help="stop once caught up"
        )

    lookup_parser = add_command("lookup", look_up, optional="output")
    source_group = lookup_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--store", help="a latest-score store")
    source_group.add_argument("--cells", help="a table of a key-value store's cells")
    applicant_group = lookup_parser.add_mutually_exclusive_group(required=True)
    applicant_group.add_argument("--id", type=int, help="one applicant")
    applicant_group.add_argument("--ids", help="a table of applicants")

    add_command("query", query, "tables", "output").add_argument(
        "name", choices=all_queries()
    )
    return parser


def _parse_grids(text: str) -> Grids:
    if text in _GRID_PRESETS:
        return _GRID_PRESETS[text]
    return {
        family: grid(**param_values)
        for family, param_values in json.loads(text).items()
    }


def _load_csv_dataset(spark: SparkSession, args: Namespace) -> book.Book:
    dataset = book.Book.from_csv(spark, args.train, args.test, args.multiline)
    return (
        dataset.with_history(open_table(args.history).read(spark))
        if args.history
        else dataset
    )


def _open_score_tables(args: Namespace) -> book.ScoreTables:
    return book.ScoreTables(open_table(args.train_scores), open_table(args.test_scores))


def _subscribe(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_topic(args.source, args.batch_cap).subscribe(
        spark, args.checkpoint, args.start
    )


def _create_stream_runner(args: Namespace) -> StreamRunner:
    return StreamRunner(args.checkpoint, None if args.drain else args.interval)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        open_table(output).overwrite(df)
    else:
        df.show(truncate=False)
