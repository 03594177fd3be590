"""End-to-end tests that chain CLI commands as an operator would run them."""

import pytest

from riskloom.cli import main
from riskloom.queries import (
    history_sql,
    intake_sql,
    saved_models_sql,
    scores_sql,
    streams_sql,
)
from riskloom.sources.score_stores import ScoreStore
from riskloom.sources.tables import ParquetTable
from riskloom.streaming.event_time import LatestScoresByEventTime
from riskloom.streaming.hourly import hourly_table
from riskloom.streaming.installments import InstallmentFeatures
from riskloom.streaming.resends import application_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)

MODEL_OPTION = "--model {data}/saved_models.parquet"


@pytest.fixture
def run(spark, data_dir, tmp_path):
    def run_command(command: str, *extra_args: str) -> None:
        main([*command.format(data=data_dir, out=tmp_path).split(), *extra_args], spark)

    return run_command


@pytest.mark.parametrize(
    "as_stream", ["", "--checkpoint {out}/intake --start earliest --drain"]
)
def test_intake_serve_and_lookup_end_to_end(spark, data_dir, tmp_path, run, as_stream):
    spark.read.parquet(f"{data_dir}/application_messages.parquet").write.parquet(
        f"{tmp_path}/requests"
    )
    run(
        "intake --requests {out}/requests --topic {out}/events --rejects {out}/refused --clock arrival "
        "--records {data}/test_applications.parquet {data}/train_applications.parquet "
        + as_stream
    )
    run(
        "serve --source {out}/events --model {data}/saved_models.parquet --checkpoint {out}/serve "
        "--log {out}/log --topic {out}/scores --store {out}/store --rejects {out}/unscored "
        "--start earliest --drain"
    )
    run("lookup --store {out}/store --ids {out}/log --output {out}/report")
    columns = ("sk_id_curr", "pd_1", "risk_band")
    expected = (
        connect_duckdb(data_dir)
        .sql(intake_sql.REQUEST_RISK_BANDS)
        .select(*columns)
        .fetchall()
    )
    assert_same_rows(
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/report"), *columns),
        expected,
    )


def test_serve_with_history_then_rescore_with_new_model(spark, tmp_path, run):
    run("history --tables {data} --output {out}/history")
    run(
        "publish --table {data}/test_applications.parquet --topic {out}/events --batch-cap 300"
    )
    run(
        "serve --source {out}/events --batch-cap 300 --model {data}/saved_models.parquet#previous "
        "--history {out}/history --stand-ins --checkpoint {out}/serve --store {out}/store "
        "--rejects {out}/unscored --start earliest --drain"
    )
    store = ScoreStore(f"{tmp_path}/store")
    before = dict(collect_sorted_rows(store.read(spark), "sk_id_curr", "pd_1"))
    run(
        "rescore --source {out}/events --model {data}/saved_models.parquet#candidate --store {out}/store"
    )
    after = dict(collect_sorted_rows(store.read(spark), "sk_id_curr", "pd_1"))
    assert len(before) == len(after) == 500
    assert all(after[applicant_id] != score for applicant_id, score in before.items())


@pytest.mark.parametrize(
    "command, source, open_result, sql",
    [
        (
            f"resends {MODEL_OPTION}",
            "application_messages",
            application_table,
            streams_sql.DEDUPLICATED_SCORES,
        ),
        (
            f"newest {MODEL_OPTION}",
            "application_messages",
            LatestScoresByEventTime,
            streams_sql.LATEST_BY_EVENT_TIME,
        ),
        (
            f"hourly {MODEL_OPTION}",
            "application_messages",
            hourly_table,
            streams_sql.HOURLY_BANDS,
        ),
        (
            "alerts",
            "score_log",
            lambda path: ParquetTable(f"{path}/alerts"),
            streams_sql.BAND_CHANGES,
        ),
        (
            "payments",
            "installment_payments",
            InstallmentFeatures,
            history_sql.INSTALLMENT_FEATURES,
        ),
    ],
    ids=["resends", "newest", "hourly", "alerts", "payments"],
)
def test_stateful_streams_match_reference_sql(
    spark, data_dir, tmp_path, run, command, source, open_result, sql
):
    spark.read.parquet(f"{data_dir}/{source}.parquet").write.parquet(f"{tmp_path}/in")
    run(
        command
        + " --source {out}/in --checkpoint {out}/checkpoint --output {out}/result --drain"
    )
    expected = connect_duckdb(data_dir).sql(sql)
    result_df = open_result(f"{tmp_path}/result").read(spark)
    assert_same_rows(
        collect_sorted_rows(result_df, *expected.columns), expected.fetchall()
    )


def test_score_and_preview_portfolio(spark, data_dir, tmp_path, run, capsys):
    spark.range(3).write.parquet(f"{tmp_path}/test")
    run(
        "score --model {data}/saved_models.parquet#current --history-tables {data} "
        "--train {data}/train_applications.parquet --test {data}/test_applications.parquet "
        "--train-scores {out}/train --test-scores {out}/test"
    )
    sql = f"SELECT sk_id_curr, pd_1 FROM ({saved_models_sql.PORTFOLIO_SCORES}) WHERE dataset = 'test'"
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/test"), sql, data_dir)
    run("preview --table {out}/train")
    assert "stored_rows" in capsys.readouterr().out


def test_tune_handles_special_characters_in_csv_headers(spark, tmp_path, run):
    lines = [f"{n},{int(n % 10 > 6)},{n % 10},kind {n % 3}" for n in range(200)]
    (tmp_path / "train.csv").write_text(
        "\n".join(["SK_ID_CURR,TARGET,Debt (k€),loan.kind", *lines])
    )
    (tmp_path / "test.csv").write_text(
        "SK_ID_CURR,Debt (k€),loan.kind\n900,0,\n901,9,kind 7"
    )
    run(
        "tune --train {out}/train.csv --test {out}/test.csv --models {out}/models "
        "--train-scores {out}/train --test-scores {out}/test --grids",
        '{"random_forest": {"trees": [5], "max_depth": [3], "min_leaf": [1]}}',
    )
    (_, low_risk_score), (_, high_risk_score) = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/test")
    )
    assert low_risk_score < 0.5 < high_risk_score
    assert "random_forest" in (tmp_path / "models/winner.json").read_text()


def test_query_runs_report_by_name(spark, data_dir, tmp_path, run):
    run("query risk_band_exposure --tables {data} --output {out}/report")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/report"), scores_sql.BAND_EXPOSURE, data_dir
    )
